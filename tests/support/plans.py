"""Helpers for inspecting the physical plans of Spark jobs."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from threading import Lock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_stdout_lock = Lock()


def explain(df: DataFrame, mode: str = "simple") -> str:
    with _stdout_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def recorded_writes(
    spark: SparkSession, plans: list[str], mode: str = "simple"
) -> Iterator[None]:
    """Disable automatic broadcast joins and append the plan of each Parquet write to ``plans``."""
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(explain(writer._df, mode))
        original_write(writer, path)

    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", record_and_write)
            yield
    finally:
        spark.conf.unset(_BROADCAST_THRESHOLD_KEY)


@contextmanager
def recorded_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
