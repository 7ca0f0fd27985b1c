"""Sessionize each store's deliveries into continuous reporting periods.

A session window needs a watermark to emit changes, which would drop late rows. A late row must
still be able to merge two periods, so the periods themselves are the state and are kept in a table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillfeed.functions.text import stripped
from tillfeed.scratch import materialize
from tillfeed.sinks.keyed import KeyedTable
from tillfeed.sinks.lake import Batch, Lake
from tillfeed.sinks.tables import REPORTING_PERIODS
from tillfeed.streaming.runner import start_flow

MAX_REPORTING_GAP = timedelta(days=14)
_STORE_KEY = ["vendor", "store_code"]


def build_daily_periods(staged: DataFrame) -> DataFrame:
    """Aggregate rows into one period per store and day, which bounds the row count per store."""
    return (
        staged.withColumn("store_code", stripped("store_code"))
        .filter(F.col("store_code") != "")
        .groupBy(*_STORE_KEY, F.col("loaded_at").cast("date").alias("day"))
        .agg(
            F.min("loaded_at").alias("first_at"),
            F.max("loaded_at").alias("last_at"),
            F.count("*").alias("n_rows"),
        )
        .drop("day")
    )


def merge_periods(periods: DataFrame) -> DataFrame:
    """Merge each store's periods that overlap or are at most ``MAX_REPORTING_GAP`` apart."""
    window = Window.partitionBy(*_STORE_KEY).orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "after_silence", F.col("first_at") > prev_max_end + F.lit(MAX_REPORTING_GAP)
        )
        .withColumn("spell", F.count_if("after_silence").over(window))
        .groupBy(*_STORE_KEY, "spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("spell")
    )


def get_reporting_periods_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, REPORTING_PERIODS, _STORE_KEY)


def start_reporting_periods(
    staged: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the reporting periods of the affected stores."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        table = get_reporting_periods_table(lake)
        new_periods = materialize(build_daily_periods(batch_df))
        affected_periods = table.read().join(new_periods, _STORE_KEY, "left_semi")
        table.upsert(batch, merge_periods(affected_periods.unionByName(new_periods)))

    return start_flow(
        staged.select(*_STORE_KEY, "loaded_at"),
        lake,
        "spell_stream",
        process_batch,
        interval,
    )
