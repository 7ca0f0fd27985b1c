"""Training label utilities: ``doc_id``/``label`` tables, holdout splits and size-capped samples."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.functions.constants import typed_literal
from tillfeed.llm.corpus import apply_session_defaults, stored, text_or_empty


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read ``doc_id`` and ``label_column``, aliased to ``label``, from the ``labels`` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", F.col(label_column).alias("label"))


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 label per ``doc_id``, dropping null, non-binary and conflicting labels."""
    label = F.col("label").cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def log_odds(n_positive: float, n_negative: float) -> float:
    """Return the smoothed log odds of label 1. With no examples, it is finite and favours label 0."""
    return math.log((n_positive + 1) / (n_negative + 2))


def sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> tuple[DataFrame, float]:
    """Return up to ``max_per_label`` documents per label and the log odds over all labelled ones.

    The sample has columns ``draw``, ``label`` and ``text``. It keeps the rows with the smallest
    ``draw``, a hash of the id, so it is independent of partitioning. If an id has several texts,
    the first in sort order is used.
    """
    labelled_df = stored(
        clean_binary_labels(labels).join(
            apply_session_defaults(docs), "doc_id", "left_semi"
        )
    )
    label_counts = dict(labelled_df.groupBy("label").count().collect())
    hashed_df = labelled_df.withColumn("draw", F.xxhash64(F.lit("sample"), "doc_id"))

    def sample_label(label: int) -> DataFrame:
        # Prefilter hashes far above the expected cutoff to keep them out of the single merge task.
        fraction = (2 * max_per_label + 100) / label_counts.get(label, 1)
        is_candidate = (F.col("label") == label) & (
            F.col("draw") / 2.0**64 + 0.5 <= fraction
        )
        return hashed_df.filter(is_candidate).orderBy("draw").limit(max_per_label)

    sample_df = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sample_label(0).union(sample_label(1))), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    return stored(sample_df), log_odds(label_counts.get(1, 0), label_counts.get(0, 0))


def limit_bytes_per_label(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Select whole texts in ``draw`` order, skipping any that would put a label over ``max_bytes``."""
    remaining_bytes = [max_bytes, max_bytes]
    selected_draws = []
    text_sizes = sample_df.select("draw", "label", F.octet_length("text")).collect()
    for draw, label, size in sorted(text_sizes):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_draws.append(draw)
    return sample_df.filter(
        F.array_contains(typed_literal(selected_draws, "array<long>"), F.col("draw"))
    )
