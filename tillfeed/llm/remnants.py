"""Drop the residual near duplicates that remain after line deduplication.

Line deduplication leaves a near duplicate with only the lines in which it differs, so it no longer
resembles the document it duplicates. Such documents are therefore compared by their original text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.corpus import (
    join_results,
    digest,
    temp_column_name,
    stored,
    text_or_empty,
)
from tillfeed.llm.near_dedup import NearDedupSettings, with_duplicate_classes
from tillfeed.scratch import materialize_with_cleanup


def drop_residual_duplicates(
    docs: DataFrame,
    originals: DataFrame,
    settings: NearDedupSettings = NearDedupSettings(),
) -> DataFrame:
    """Deduplicate materialized ``docs`` by the near-duplicate classes of their ``originals``.

    The lowest id in each class is kept. A row matches an original if it has the same id and all of
    its lines occur in that original. Unmatched rows, including those with a null id, are kept. Null
    text is treated as empty, identical rows are kept or dropped together, other columns pass
    through, and empty input gives empty output.
    """
    duplicates_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_residual_duplicates(docs, originals, settings)
    )
    is_duplicate_col = temp_column_name()
    flagged_df = join_results(
        docs,
        _doc_key_columns(),
        duplicates_df,
        lambda row: {is_duplicate_col: row.isNotNull()},
    )
    return flagged_df.filter(~F.col(is_duplicate_col)).drop(is_duplicate_col)


def _doc_key_columns() -> list[Column]:
    return [F.col("doc_id"), digest(text_or_empty()).alias("digest")]


def _find_residual_duplicates(
    docs: DataFrame, originals: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    text = text_or_empty()
    key_columns = _doc_key_columns()
    classes_df = with_duplicate_classes(originals.select("doc_id", "text"), settings)
    near_duplicates_df = stored(
        classes_df.filter(F.col("class_size") > 1).select(*key_columns, "class_id")
    )
    candidates_df = stored(
        near_duplicates_df.join(docs, "doc_id", "left_semi").distinct()
    )
    original_text_df = originals.select(*key_columns, text.alias("before")).join(
        candidates_df, ["doc_id", "digest"]
    )
    current_text_df = docs.select("doc_id", "text").join(
        candidates_df, "doc_id", "left_semi"
    )
    added_lines = F.array_except(F.split(text, "\n"), F.split("before", "\n"))
    members_df = current_text_df.join(original_text_df, "doc_id").filter(
        F.size(added_lines) == 0
    )
    members_df = stored(members_df.select(*key_columns, "class_id"))
    min_ids_df = stored(
        members_df.groupBy("class_id").agg(F.min("doc_id").alias("first"))
    )
    duplicates_df = members_df.join(min_ids_df, "class_id").filter(
        F.col("doc_id") > F.col("first")
    )
    return duplicates_df.select("doc_id", "digest").distinct()
