"""A weekly volume index that is robust to stores joining, leaving or skipping weeks.

Log weekly volume is fitted with a two-way fixed effects model (store and date). Demeaning each
store's values eliminates the store effects, leaving one normal equation per date. Spark aggregates
the equations across stores, so the data collected to the driver is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.analytics.scope import filter_by_location_type, filter_positive_quantities
from tillfeed.functions.constants import typed_literal
from tillfeed.schemas import STORE_TYPE
from tillfeed.scratch import materialize

_STORES_PER_BATCH = 2_000
_TOLERANCE = 1e-11


def volume_index(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the store count and volume index (the exponentiated date effect) for each date."""
    weekly = filter_positive_quantities(facts).groupBy(
        "loc_id", F.unix_date("trans_date").alias("day")
    )
    log_volumes = weekly.agg(F.log(F.sum("trans_qty")).alias("value"))
    store_series = materialize(
        filter_by_location_type(log_volumes, locations, STORE_TYPE)
        .groupBy("loc_id")
        .agg(F.collect_list(F.struct("day", "value")).alias("weeks"))
        .select(F.col("weeks.day").alias("days"), F.col("weeks.value").alias("values"))
    )
    totals = _sum_demeaned_values(store_series)
    days = np.array([row.day for row in totals], dtype=np.int64)
    matvec = _build_normal_operator(store_series, days)
    effects = _solve_minimum_norm(
        matvec, np.array([row.total for row in totals], dtype=float)
    )
    result = [
        {"day": row.day, "n_stores": row.n_stores, "effect": effect}
        for row, effect in zip(totals, effects.tolist())
    ]
    rows = F.inline(
        typed_literal(result, "array<struct<day:int,n_stores:bigint,effect:double>>")
    )
    return (
        facts.sparkSession.range(0, 1, numPartitions=1)
        .select(rows)
        .select(F.date_from_unix_date("day"), "n_stores", F.exp("effect"))
        .toDF("trans_date", "n_stores", "volume_index")
    )


def _sum_demeaned_values(store_series: DataFrame) -> list:
    """Collect each day's store count and sum of store-demeaned ``values``, sorted by day."""
    mean = F.aggregate("value", F.lit(0.0), lambda acc, x: acc + x) / F.size("value")
    per_day = (
        store_series.select(F.col("days").alias("day"), F.col("values").alias("value"))
        .withColumn("mean", mean)
        .select("mean", F.inline(F.arrays_zip("day", "value")))
        .groupBy("day")
        .agg(
            F.count("*").alias("n_stores"),
            F.sum(F.col("value") - F.col("mean")).alias("total"),
        )
    )
    return sorted(per_day.collect())


def _build_normal_operator(
    store_series: DataFrame, days: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies date effects by the sparse normal equations matrix.

    The product is the demeaned sum per date. There is one entry per date pair that shares a store.
    """
    n = len(days)

    def compute_partial_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _STORES_PER_BATCH):
                store_days = batch.column(0).slice(start, _STORES_PER_BATCH)
                lengths = store_days.value_lengths().to_numpy()
                day_indices = days.searchsorted(store_days.flatten())
                unique_indices, columns = np.unique(day_indices, return_inverse=True)
                incidence = np.zeros((len(store_days), len(unique_indices)))
                incidence[np.repeat(np.arange(len(store_days)), lengths), columns] = 1
                block = np.diag(incidence.sum(axis=0)) - incidence.T @ (
                    incidence / lengths[:, None]
                )
                flat_indices = unique_indices[:, None] * n + unique_indices
                yield pa.record_batch(
                    {"at": flat_indices[block != 0], "value": block[block != 0]}
                )

    entries = (
        store_series.select("days")
        .mapInArrow(compute_partial_entries, "at bigint, value double")
        .groupBy("at")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    rows, columns = np.divmod(entries["at"].to_numpy(), max(n, 1))
    values = entries["value"].to_numpy()
    return lambda effects: np.bincount(rows, values * effects[columns], n)


def _solve_minimum_norm(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve the linear system with the conjugate gradient method.

    Starting from zero yields the minimum-norm solution, in which the effects average 0 within
    each connected component of dates linked by shared stores.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual.copy()
    squared_error = residual @ residual
    threshold = _TOLERANCE**2 * max(squared_error, 1.0)
    for _ in range(10 * len(rhs) + 1):
        if squared_error <= threshold:
            return solution
        matvec_direction = matvec(direction)
        step = squared_error / (direction @ matvec_direction)
        solution += step * direction
        residual -= step * matvec_direction
        squared_error, prev_squared_error = residual @ residual, squared_error
        direction = residual + direction * (squared_error / prev_squared_error)
    raise ArithmeticError("the volume index did not converge")
