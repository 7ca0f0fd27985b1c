"""End-to-end query tests covering edge-case input, empty tables and task failures."""

from __future__ import annotations

import os
from collections import Counter
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tillfeed.llm import corpus, queries
from tillfeed.llm.near_dedup import with_duplicate_classes
from tillfeed.parallel import run_concurrently
from tillfeed.scratch import materialize

QUERIES = (
    queries.deduplicated_lines,
    queries.quality_scores,
    queries.mixing_rates,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.token_round_trip,
    queries.duplicate_classes,
    queries.language_model_scores,
    queries.rule_verdicts,
    queries.license_labels,
)
# The result columns that may be null.
NULLABLE_COLUMNS = {
    "doc_id",
    "text",
    "source",
    "class_id",
    "failed_rule",
    "first_word",
    "last_word",
}


@pytest.mark.parametrize("n_rows", [len(EDGE_CASE_TEXTS), 0])
def test_queries_return_one_row_per_input_without_unexpected_nulls(
    spark, tmp_path, n_rows
):
    extra_columns = dict.fromkeys(
        ["score", "held_out", "quality", "toxic", "draw"], F.lit("extra")
    )
    docs = make_edge_case_documents(spark).limit(n_rows).withColumns(extra_columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    label_col = F.nullif(F.pmod("doc_id", F.lit(3)), F.lit(2)).cast("int")
    labels_df = docs.withColumns({"quality": label_col, "toxic": label_col})
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    def run_query(query):
        return query(spark, str(tmp_path)).collect()

    for rows in run_concurrently(
        spark, *(partial(run_query, query) for query in QUERIES)
    ):
        assert Counter(row.doc_id for row in rows) == Counter(
            n for n, _ in EDGE_CASE_TEXTS[:n_rows]
        )
        assert {
            name for row in rows for name in row.asDict() if row[name] is None
        } <= NULLABLE_COLUMNS


def test_read_documents_repartitions_only_small_tables(spark, tmp_path, monkeypatch):
    docs = make_edge_case_documents(spark).withColumn("_metadata", F.lit("extra"))
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    # The native operators also use read_documents, so it must not rely on the RDD API.
    monkeypatch.setattr(type(docs), "rdd", None)

    def count_partitions() -> int:
        df = corpus.read_documents(spark, str(tmp_path))
        assert df.columns == docs.columns and df.count() == len(EDGE_CASE_TEXTS)
        return df.select(F.spark_partition_id()).distinct().count()

    assert count_partitions() > 1 or spark.sparkContext.defaultParallelism == 1
    monkeypatch.setattr(corpus, "_SMALL_BYTES_PER_CORE", 1)
    assert count_partitions() == 1


def test_task_retries_do_not_corrupt_intermediate_tables(spark, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    def materialize_with_task_failure(df):
        return materialize(df.mapInArrow(fail_first_attempt, df.schema))

    monkeypatch.setattr(corpus, "materialize", materialize_with_task_failure)
    docs = documents(
        spark, [(n, f"{generate_text(n % 5, 100)} end{n}") for n in range(20)]
    )
    clusters = dict(with_duplicate_classes(docs).select("doc_id", "class_id").collect())
    assert clusters == {n: n % 5 for n in range(20)}
