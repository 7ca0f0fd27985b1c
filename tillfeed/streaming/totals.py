"""Aggregate staging rows into control totals and weekly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillfeed.functions.measures import as_money, as_quantity
from tillfeed.schemas import FILE_KEY, UNKNOWN_PRODUCT
from tillfeed.session import set_defaults
from tillfeed.sinks.keyed import KeyedTable
from tillfeed.sinks.lake import Batch, Lake
from tillfeed.sinks.tables import WEEKLY_TOTALS
from tillfeed.streaming.runner import start_flow

_WEEK_KEY = ("vendor", "week_ending", "prod_id")
# Weekly totals accept arbitrarily late rows, so their state must be able to exceed the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def compute_control_totals(staged: DataFrame) -> DataFrame:
    """Return row counts and sales per file, so consumers can verify exactly-once delivery."""
    return staged.groupBy(*FILE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("week_ending").isNull()).alias("n_undated"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum(as_money(F.col("sales"))).alias("total_sales"),
    )


def weekly_totals(staged: DataFrame) -> DataFrame:
    """Aggregate dated rows by vendor, week and product. Accepts a batch or streaming DataFrame."""
    return (
        staged.filter(F.col("week_ending").isNotNull())
        .fillna({"prod_id": UNKNOWN_PRODUCT})
        .groupBy(*_WEEK_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(as_quantity(F.col("eq_units"))).alias("trans_qty"),
            F.sum(as_money(F.col("sales"))).alias("total_sales"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def get_weekly_totals_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, WEEKLY_TOTALS, _WEEK_KEY)


def start_weekly_totals(
    staged: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_totals`` in Spark's state store and upsert the totals that change.

    Restatements can arrive months late, so there is no watermark and a week is never finalized.
    """

    def process_batch(batch: Batch, updated_totals: DataFrame) -> None:
        table = get_weekly_totals_table(lake)
        if table.holds(batch):
            # State is committed only when the batch is evaluated, so force evaluation on replay.
            updated_totals.write.format("noop").mode("append").save()
        table.upsert(batch, updated_totals)

    set_defaults(lake.spark, _ROCKSDB_STATE_CONF)
    return start_flow(
        weekly_totals(staged), lake, "totals_stream", process_batch, interval, "update"
    )
