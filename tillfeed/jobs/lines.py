"""Jobs that run individual steps on feed lines: products, dates, measures and weeks."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.operators import conform, date_formats, matching, weeks
from tillfeed.operators.alerts import compute_file_metrics
from tillfeed.operators.layouts import is_wide
from tillfeed.operators.stores import Geography
from tillfeed.parallel import run_concurrently
from tillfeed.schemas import (
    DIM_BRAND,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_POS,
    FEED_LINES,
    FILE_KEY,
)
from tillfeed.scratch import materialize
from tillfeed.settings import WIDE, Settings
from tillfeed.sinks.lake import Lake
from tillfeed.sinks.tables import BACKFILLED_ROWS, REJECTED_FILES
from tillfeed.sources.inputs import InputReader


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each line's barcode to a product using five tiers of barcode variants."""
    inputs = InputReader(spark, data_dir)
    products = matching.require_products(inputs.read(DIM_PRODUCT))
    matched_lines = matching.match_products(inputs.read(FEED_LINES), products)
    return matched_lines.select(
        "file_id", "line_no", "product_upc", "prod_id", "match_tier"
    )


def summarize_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize barcode matches per file, including the unmatched barcodes."""
    inputs = InputReader(spark, data_dir)
    return matching.summarize_matches(inputs.read(FEED_LINES), inputs.read(DIM_PRODUCT))


def list_unmatched_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vendor's unmatched barcodes, for maintaining the product dimension."""
    inputs = InputReader(spark, data_dir)
    return matching.find_unmatched_barcodes(
        inputs.read(FEED_LINES), inputs.read(DIM_PRODUCT)
    )


def stamp_week_ending(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Parse line dates, assign each file a Saturday week ending, and record bad-date files."""
    inputs = InputReader(spark, data_dir)
    lines = inputs.read(FEED_LINES)
    settings = inputs.settings(**options)
    if settings.infer_dates:
        lines = date_formats.normalize_dates(lines, settings)
    profiles = materialize(
        conform.profile_files(lines, settings).select(
            *FILE_KEY, "latest_at", "week_ending", conform.BAD_DATE
        )
    )
    _record_rejects(profiles, conform.BAD_DATE, Lake(spark, out_dir))
    dated_lines = conform.assign_week_ending(
        lines, profiles.filter(~F.col(conform.BAD_DATE)), settings
    )
    return dated_lines.select(
        "file_id", "line_no", "vendor", "trans_date", "week_ending"
    )


def infer_date_formats(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Infer each file's date format, and count the lines that only parse correctly with it."""
    inputs = InputReader(spark, data_dir)
    return date_formats.infer_date_formats(
        inputs.read(FEED_LINES), inputs.settings(**options)
    )


def conform_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply vendor defaults and clean measures; record files whose units cannot be derived."""
    inputs = InputReader(spark, data_dir)
    lines = inputs.read(FEED_LINES)
    settings = inputs.settings()
    profiles = conform.profile_files(
        lines.filter(settings.unit_price().isNotNull()), settings
    )
    rejected_files = _record_rejects(profiles, conform.BAD_SALES, Lake(spark, out_dir))
    return conform.conform_measures(
        lines.join(rejected_files, FILE_KEY, "left_anti"), settings
    ).select(
        "file_id", "line_no", "vendor", "store", "postal_code", "sales", "eq_units"
    )


def recent_loaded_weeks(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """List the five most recent weeks in the fact table for each vendor's chain."""
    inputs = InputReader(spark, data_dir)
    settings = inputs.settings(**options)
    return _read_loaded_weeks(inputs, settings, settings.recent_weeks)


def select_new_weeks(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Determine which wide files contain a week that has not been loaded yet."""
    inputs = InputReader(spark, data_dir)
    settings = inputs.settings(**options)
    profiles = conform.profile_files(
        inputs.read(FEED_LINES).filter(is_wide(settings)), settings
    )
    file_weeks = profiles.filter(~F.col(conform.BAD_DATE)).select(
        *FILE_KEY, "week_ending", "n_kept"
    )
    file_weeks, loaded_weeks = run_concurrently(
        spark,
        lambda: materialize(file_weeks),
        lambda: _read_loaded_weeks(
            inputs, settings.only(settings.vendors(WIDE)), settings.recent_weeks
        ),
    )
    return weeks.decide_week_loads(
        file_weeks, weeks.get_occupied_weeks(loaded_weeks), settings
    )


def backfill_wide_weeks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Backfill every week in the wide files missing from the fact table, not just the latest."""
    inputs = InputReader(spark, data_dir)
    lake = Lake(spark, out_dir)
    lines = inputs.read(FEED_LINES)
    settings = inputs.settings(**options)
    backfilled_weeks = (
        lake.read(BACKFILLED_ROWS).select("vendor", "week_ending").distinct()
    )
    existing_weeks = weeks.get_occupied_weeks(
        _read_loaded_weeks(inputs, settings, None), backfilled_weeks
    )
    with lake.next_batch("backfill") as batch:
        batch.append(
            BACKFILLED_ROWS,
            lambda: weeks.backfill_weeks(lines, existing_weeks, settings),
        )
    return lake.read(BACKFILLED_ROWS).select(*BACKFILLED_ROWS.columns)


def file_run_metrics(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Count input lines, output rows, stores and new products per file."""
    inputs = InputReader(spark, data_dir)
    return compute_file_metrics(
        *map(inputs.read, (FEED_LINES, DIM_PRODUCT, DIM_BRAND)),
        Geography.read(inputs.read),
        inputs.settings(**options),
    )


def _read_loaded_weeks(
    inputs: InputReader, settings: Settings, max_weeks: int | None
) -> DataFrame:
    return weeks.get_loaded_weeks(
        inputs.read(FACT_POS), inputs.read(DIM_LOCATION), settings, max_weeks
    )


def _record_rejects(profiles: DataFrame, reason: str, lake: Lake) -> DataFrame:
    rejected_files = profiles.filter(F.col(reason)).withColumn("reason", F.lit(reason))
    with lake.next_batch(reason) as batch:
        return batch.append(REJECTED_FILES, rejected_files)
