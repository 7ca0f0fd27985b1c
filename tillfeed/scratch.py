"""Materialize intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillfeed.folders import Folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillfeed-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a single-JVM session may leave that unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_local_temp_folder().name}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tillfeed-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` as Parquet to the shared folder and read them back.

    The copy survives executor loss and truncates the lineage. Its size is also known, so Spark can
    decide whether to broadcast it before shuffling the other side of a join.
    """
    return _write_and_reload(rows, _new_table_path(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = _new_table_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(build_df(), path)


def materialize_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize each DataFrame before requesting the next, and return their union."""
    return reduce(DataFrame.unionByName, map(materialize, dfs))


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect ``aggregates`` as observed metrics during the write."""
    observation = Observation()
    metric_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write tables materialized inside the block to a temporary folder that is deleted on exit.

    DataFrames used after the block must come from published tables.
    """
    folder = new_scratch_path(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        Folder(spark, folder).remove()


def _new_table_path(spark: SparkSession) -> str:
    scope_folder = _scope.get()
    return (
        f"{scope_folder}/{uuid.uuid4().hex}"
        if scope_folder
        else new_scratch_path(spark)
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
