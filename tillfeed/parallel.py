"""Helpers that increase parallelism when a step's input is small."""

from __future__ import annotations

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SMALL_SPLITS_PER_CORE = 2


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently.

    Results are returned in the order of ``actions``. All actions finish before an error is raised.
    """
    # Each wrapper holds its own copy of the job group and other thread-local Spark properties.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
    return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before work that costs far more than the read.

    A scan that already has enough partitions is returned unchanged, so bulk data is never shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > _SMALL_SPLITS_PER_CORE * n_cores:
        return df
    return df.repartition(n_cores, key)
