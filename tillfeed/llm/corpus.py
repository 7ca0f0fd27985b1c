"""Corpus table access and DataFrame helpers shared by several operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.scratch import materialize
from tillfeed.session import SKEW_SETTINGS, set_defaults, switched_on

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Names of the columns returned by ``document_key``.
KEY = ("rank", "tie")
WORD = r"[^\x20\x09-\x0D]+"

_LAST_RANK = 2**63 - 1
# Above this size, Spark's input splits keep all cores busy regardless of the number of files.
_SMALL_BYTES_PER_CORE = 256 << 20
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TEXT_SETTINGS = {
    **SKEW_SETTINGS,
    # Rows contain whole texts, so Arrow batches limited only by row count grow too large.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20),
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a few small files to avoid idle cores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cores = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) >= cores
        or _total_file_bytes(docs) > _SMALL_BYTES_PER_CORE * cores
    ):
        return docs
    return docs.repartition(cores, "doc_id")


def _total_file_bytes(df: DataFrame) -> int:
    metadata = df.metadataColumn("_metadata")
    sizes = df.select(
        metadata["file_path"], metadata["file_size"].alias("size")
    ).distinct()
    return sizes.agg(F.sum("size")).first()[0] or 0


def apply_session_defaults(docs: DataFrame) -> DataFrame:
    """Apply session defaults for large rows and skewed keys where unset, and return ``docs``."""
    set_defaults(docs.sparkSession, _TEXT_SETTINGS)
    return docs


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest(text: Column) -> Column:
    """Return the 16-byte MD5 hash of a text, for use as a join or grouping key."""
    return F.unhex(F.md5(text))


def document_rank() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_RANK))


def document_key() -> list[Column]:
    """Return non-null columns that identify and order documents, even with duplicate ids."""
    return [document_rank().alias("rank"), F.xxhash64(text_or_empty()).alias("tie")]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and clean up their shuffle files."""
    with switched_on(rows.sparkSession, _DROP_SHUFFLE_FILES):
        return materialize(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def with_derived_columns(
    rows: DataFrame,
    value: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns returned by ``build_columns(value)``, evaluating ``value`` once per row."""
    temp_col = temp_column_name()
    return (
        rows.withColumn(temp_col, value)
        .withColumns(dict(build_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def with_struct_fields(rows: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of a struct as top-level columns."""
    return with_derived_columns(
        rows, struct, lambda value: {name: value[name] for name in names}
    )


def join_results(
    docs: DataFrame,
    key: list[Column],
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching row of ``results`` as a struct, or null if there is no
    match. ``results`` must have at most one row per value of the named ``key`` columns.
    """
    result_col = temp_column_name()
    key_aliases = {name: temp_column_name() for name in docs.select(*key).columns}
    keyed = docs.withColumns(dict(zip(key_aliases.values(), key)))
    packed = results.select(F.struct(*results.columns).alias(result_col))
    joined = keyed.join(
        packed,
        [F.col(key_aliases[name]) == F.col(result_col)[name] for name in key_aliases],
        "left",
    )
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        result_col, *key_aliases.values()
    )
