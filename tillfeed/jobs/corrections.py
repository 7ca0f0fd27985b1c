"""Jobs that correct data already loaded into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.analytics.quality import find_duplicate_loads
from tillfeed.operators.stores import Geography
from tillfeed.plans import corrections
from tillfeed.plans.warehouse import load_audit, load_facts
from tillfeed.schemas import DIM_LOCATION, DIM_PRODUCT, FACT_POS, STAGED_ROWS
from tillfeed.sinks import tables
from tillfeed.sinks.lake import INITIAL_BATCH, Lake
from tillfeed.sources.inputs import InputReader


def consolidate_star(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_id: str | int = 1,
) -> DataFrame:
    """Deduplicate the product and location dimensions and remap the facts' foreign keys.

    The merged dimensions, all facts and the mapping from old to surviving IDs are written as one
    batch, so reruns with the same ``batch_id`` are idempotent. Returns one row per surviving
    dimension record, with its fact totals.
    """
    star_dfs = map(
        InputReader(spark, data_dir).read, (FACT_POS, DIM_PRODUCT, DIM_LOCATION)
    )
    with Lake(spark, out_dir).batch(batch_id) as batch:
        return corrections.deduplicate_star(batch, *star_dfs)


def withdraw_repeated_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate file loads from the staging, audit and fact tables.

    Operates on the tables in ``out_dir``, first building any missing ones from the staged rows.
    Returns the removed and remaining totals per vendor and week.
    """
    inputs = InputReader(spark, data_dir)
    lake = Lake(spark, out_dir)
    with lake.batch(INITIAL_BATCH) as initial_batch:
        if not lake.has(tables.STAGING):
            staged_df = inputs.read(STAGED_ROWS).withColumn("row_idx", F.lit(None))
            initial_batch.append(tables.STAGING, staged_df)
        if not lake.has(tables.AUDIT):
            load_audit(
                initial_batch, lake.read(tables.STAGING), Geography.read(inputs.read)
            )
    for pending_batch in lake.pending(tables.AUDIT.folder, tables.LOADED_FACTS.folder):
        load_facts(pending_batch)
    with lake.next_batch("withdrawal") as batch:
        duplicates_df = find_duplicate_loads(lake.read(tables.STAGING)).filter(
            "is_repeat"
        )
        corrections.withdraw_files(batch, duplicates_df)
    return corrections.summarize_withdrawals(lake)
