"""Streaming jobs.

Each job processes all available input and returns the current state of its output table. If
``every`` is set to a trigger interval such as ``"2 minutes"``, the job runs until it is stopped.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.functions.text import normalize_name
from tillfeed.plans.end_to_end import compute_loaded_totals
from tillfeed.plans.staging import staged_records
from tillfeed.schemas import (
    BATCH_ID,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_POS,
    FEED_LINES,
    STAGED_ROWS,
    STORED_OBJECTS,
)
from tillfeed.sinks import tables
from tillfeed.sinks.lake import Lake
from tillfeed.sinks.star import StarSchema
from tillfeed.sources.inputs import InputReader
from tillfeed.sources.objects import DELIVERY_KEY
from tillfeed.streaming import ingest, spells, totals


def stream_route_mail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    **options: Any,
) -> DataFrame:
    """Route incoming emails and write their feeds to the landing zone exactly once."""
    inputs = InputReader(spark, data_dir)
    lake = Lake(spark, out_dir)
    objects_df = inputs.stream(STORED_OBJECTS)
    settings = inputs.settings(**options)
    ingest.start_mail_routing(objects_df, lake, settings, every).awaitTermination()
    return lake.read(tables.MAIL_OUTCOMES).select(*tables.MAIL_OUTCOMES.columns)


def stream_transform_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    **options: Any,
) -> DataFrame:
    """Transform new landing files by vendor layout; return a ledger summary per delivery."""
    inputs = InputReader(spark, data_dir)
    star = StarSchema(Lake(spark, out_dir), inputs.read)
    objects_df = inputs.stream(STORED_OBJECTS)
    settings = inputs.settings(**options)
    ingest.start_transform(objects_df, star, settings, every).awaitTermination()
    return (
        star.lake.read(tables.FILE_LEDGER)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count_distinct("file_id").alias("n_arrivals"),
            F.max_by("verdict", F.struct(~F.col("is_repeat"), BATCH_ID)).alias(
                "verdict"
            ),
            F.max("week_ending").alias("week_ending"),
            F.max("n_kept").alias("n_lines"),
        )
    )


def stream_autoload_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally load new canonical CSV files into the staging table."""
    objects_df = InputReader(spark, data_dir).stream(STORED_OBJECTS)
    lake = Lake(spark, out_dir)
    ingest.start_staging(objects_df, lake, every).awaitTermination()
    return staged_records(lake)


def stream_staging_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit each staging insert exactly once across runs; return control totals per file."""
    staged_df = InputReader(spark, data_dir).stream(STAGED_ROWS)
    lake = Lake(spark, out_dir)
    ingest.start_change_feed(staged_df, lake, every).awaitTermination()
    return totals.compute_control_totals(lake.read(tables.STAGING_CHANGES))


def stream_load_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join new staging rows to the current dimensions, then load the audit and fact tables.

    In production this runs with ``every="2 minutes"``.
    """
    inputs = InputReader(spark, data_dir)
    lake = Lake(spark, out_dir)
    staged_df = inputs.stream(STAGED_ROWS)
    ingest.start_warehouse_load(staged_df, lake, inputs.read, every).awaitTermination()
    return lake.read(tables.LOADED_FACTS).select(*FACT_POS.columns)


def stream_grow_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Insert new stores from incoming feed lines; return insert counts per chain and store code.

    ``was_listed`` flags a store that was already in the dimension but arrived with new attributes.
    """
    inputs = InputReader(spark, data_dir)
    star = StarSchema(Lake(spark, out_dir), inputs.read)
    lines_df = inputs.stream(FEED_LINES)
    ingest.start_store_dimension_updates(
        lines_df, star, inputs.settings(), every
    ).awaitTermination()
    key_cols = [
        normalize_name("loc_name").alias("store"),
        normalize_name("store_code").alias("store_code"),
    ]
    existing_df = (
        inputs.read(DIM_LOCATION)
        .select(*key_cols, F.lit(True).alias("was_listed"))
        .distinct()
    )
    return (
        star.added(DIM_LOCATION)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("n_added"))
        .join(existing_df, ["store", "store_code"], "left")
        .fillna({"was_listed": False})
        .select("store", "store_code", "was_listed", "n_added")
    )


def stream_grow_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    **options: Any,
) -> DataFrame:
    """Insert new competitor products from incoming panel files; return all inserted rows."""
    inputs = InputReader(spark, data_dir)
    star = StarSchema(Lake(spark, out_dir), inputs.read)
    lines_df = inputs.stream(FEED_LINES, in_slices=False)
    settings = inputs.settings(**options)
    ingest.start_product_dimension_updates(
        lines_df, star, settings, every
    ).awaitTermination()
    other_cols = (name for name in DIM_PRODUCT.columns if name != "upc")
    return star.added(DIM_PRODUCT).select("upc", *other_cols)


def stream_weekly_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain weekly totals per vendor and product, including arbitrarily late staging rows."""
    staged_df = InputReader(spark, data_dir).stream(STAGED_ROWS)
    lake = Lake(spark, out_dir)
    totals.start_weekly_totals(staged_df, lake, every).awaitTermination()
    return totals.get_weekly_totals_table(lake).read()


def stream_reporting_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each store's deliveries into continuous periods to detect reporting gaps."""
    staged_df = InputReader(spark, data_dir).stream(STAGED_ROWS)
    lake = Lake(spark, out_dir)
    spells.start_reporting_periods(staged_df, lake, every).awaitTermination()
    return spells.get_reporting_periods_table(lake).read()


def stream_mail_to_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    **options: Any,
) -> DataFrame:
    """Run the restartable end-to-end pipeline from email to facts; return its control totals."""
    inputs = InputReader(spark, data_dir)
    star = StarSchema(Lake(spark, out_dir), inputs.read)
    objects_df = inputs.stream(STORED_OBJECTS)
    settings = inputs.settings(**options)
    ingest.start_mail_to_fact(objects_df, star, settings, every).awaitTermination()
    return compute_loaded_totals(star)
