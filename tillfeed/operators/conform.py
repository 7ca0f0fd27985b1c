"""Parse and validate the dates and measures of feed lines. One invalid line rejects its file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.dates import nearest_saturday, parse_feed_date
from tillfeed.functions.measures import coerce_measure, derive_units, parse_number
from tillfeed.functions.text import non_blank, normalize_zip, or_empty, stripped
from tillfeed.operators.joins import join_aggregate
from tillfeed.operators.layouts import is_wide
from tillfeed.schemas import FILE_KEY
from tillfeed.settings import Settings

BAD_DATE = "bad_date"
BAD_SALES = "bad_sales"


def with_sold_at(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add ``sold_at``: ``trans_date`` parsed as a timestamp, or null if it cannot be parsed."""
    parsed = parse_feed_date(F.col("sold_at"), settings.date_formats)
    return lines.withColumn("sold_at", stripped("trans_date")).withColumn(
        "sold_at", parsed
    )


def has_bad_date() -> Column:
    """Return whether a line has a non-blank date that ``with_sold_at`` could not parse."""
    return F.col("sold_at").isNull() & non_blank("trans_date").isNotNull()


def has_bad_sales(settings: Settings) -> Column:
    """Return whether a line's units must be derived from a non-numeric sales amount."""
    return settings.unit_price().isNotNull() & parse_number(stripped("sales")).isNull()


def profile_files(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per file with its line counts, dates and validation results.

    ``bad_date`` is set if any date is unparseable or the file has no dates. ``bad_sales`` is set if
    units must be derived from a non-numeric sales amount. ``bad_date_cell`` and ``bad_sales_cell``
    hold the first invalid values. ``n_kept`` counts the lines that ``assign_week_ending`` retains.
    Lines are pre-aggregated by date string to avoid parsing the same value for every line.
    """
    date_error = F.when(has_bad_date(), F.struct("line_no", "trans_date"))
    invalid_sales = F.when(has_bad_sales(settings), or_empty("sales")).alias("bad")
    date_stats = (
        lines.groupBy(*FILE_KEY, "trans_date", invalid_sales)
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("line_no"))
        .transform(with_sold_at, settings)
        .groupBy(*FILE_KEY, "sold_at")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min(date_error).alias("date_fault"),
            F.min(F.nvl2("bad", F.struct("line_no", "bad"), F.lit(None))).alias(
                "sales_fault"
            ),
        )
    )
    latest_at = F.max("sold_at")
    return date_stats.groupBy(*FILE_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        F.when(is_wide(settings), F.max_by("n_lines", "sold_at"))
        .otherwise(F.sum("n_lines"))
        .alias("n_kept"),
        latest_at.alias("latest_at"),
        nearest_saturday(latest_at).alias("week_ending"),
        ((F.count("date_fault") > 0) | latest_at.isNull()).alias(BAD_DATE),
        (F.count("sales_fault") > 0).alias(BAD_SALES),
        F.min("date_fault").trans_date.alias("bad_date_cell"),
        F.min("sales_fault").bad.alias("bad_sales_cell"),
    )


def content_rejection_reason() -> Column:
    """Return the first rejection reason in a file's profile, or null if there is none."""
    return F.when(F.col(BAD_DATE), BAD_DATE).when(F.col(BAD_SALES), BAD_SALES)


def assign_week_ending(
    lines: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Filter lines to the profiled files, parse their dates, and assign each file to one week.

    Wide files restate earlier weeks, so only the lines for their latest date are retained. Each
    line is joined to its file's profile columns, including ``week_ending``.
    """
    return (
        with_sold_at(lines, settings)
        .transform(join_aggregate, profiles, FILE_KEY)
        .filter(~is_wide(settings) | (F.col("sold_at") == F.col("latest_at")))
        .withColumn("trans_date", F.col("sold_at"))
        .drop("sold_at")
    )


def parse_measures(lines: DataFrame) -> DataFrame:
    """Parse the ``sales`` and ``eq_units`` columns as numbers."""
    measure_cols = ("sales", "eq_units")
    stripped_lines = lines.withColumns({name: stripped(name) for name in measure_cols})
    return stripped_lines.withColumns(
        {name: coerce_measure(F.col(name)) for name in measure_cols}
    )


def conform_measures(lines: DataFrame, settings: Settings) -> DataFrame:
    """Set the chain name, parse measures, derive missing units, and normalize postal codes."""
    price = settings.unit_price()
    units = F.when(price.isNull(), F.col("eq_units")).otherwise(
        derive_units(F.col("sales"), price)
    )
    return parse_measures(lines).withColumns(
        {
            "eq_units": units,
            "store": settings.chain(),
            "postal_code": normalize_zip("postal_code"),
        }
    )
