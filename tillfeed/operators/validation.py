"""Validate landed files. An invalid file is rejected in full and never affects other files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.paths import extension
from tillfeed.operators.conform import (
    BAD_DATE,
    BAD_SALES,
    content_rejection_reason,
    profile_files,
)
from tillfeed.operators.joins import join_aggregate
from tillfeed.operators.layouts import MISSING_COLUMN, is_wide, select_data_lines
from tillfeed.operators.matching import count_matches
from tillfeed.schemas import FILE_KEY
from tillfeed.settings import LAYOUTS, Settings
from tillfeed.sources.objects import DELIVERY_KEY

ACCEPTED = "accepted"
DUPLICATE = "duplicate"
UNCONFIGURED = "unconfigured"
UNSUPPORTED_FORMAT = "unsupported_format"
EMPTY_AFTER_CLEAN = "empty_after_clean"
UNMATCHED_PRODUCTS = "unmatched_products"


def with_first_delivery(listing: DataFrame) -> DataFrame:
    """Add ``first_file_id``, the lowest file id with the same delivery key."""
    first_file_ids = listing.groupBy(*DELIVERY_KEY).agg(
        F.min("file_id").alias("first_file_id")
    )
    return join_aggregate(listing, first_file_ids, DELIVERY_KEY)


def flag_duplicate_arrivals(
    listing: DataFrame, previous_arrivals: DataFrame
) -> DataFrame:
    """Add ``is_repeat``, set for duplicates of a previous arrival or of an earlier listed file."""
    originals = (
        previous_arrivals.filter(~F.col("is_repeat")).groupBy(*DELIVERY_KEY).count()
    )
    is_duplicate = F.col("count").isNotNull() | (
        F.col("file_id") != F.col("first_file_id")
    )
    joined = join_aggregate(
        with_first_delivery(listing), originals, DELIVERY_KEY, "left"
    )
    return joined.select(*listing.columns, is_duplicate.alias("is_repeat"))


def filter_finalized_arrivals(
    previous_arrivals: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the previous arrivals whose verdict is final, regardless of changes to the settings."""
    finalized = ledger.filter(F.col("verdict").isin(ACCEPTED, DUPLICATE))
    return previous_arrivals.join(finalized, "file_id", "left_semi")


def filter_arrivals_to_parse(arrivals: DataFrame, settings: Settings) -> DataFrame:
    """Return the arrivals whose verdict depends on their content."""
    return arrivals.filter(_metadata_verdict(settings).isNull())


def validate_files(
    arrivals: DataFrame, extracted: DataFrame, settings: Settings
) -> DataFrame:
    """Add a ``verdict`` to every arrival, plus the week and line counts for accepted files.

    ``detail`` holds the reader's error, the actual header, or the first invalid cell.
    """
    problem = F.col("problem")
    problems = (
        extracted.filter(problem.isNotNull())
        .select(*FILE_KEY, "problem", "seen")
        .distinct()
    )
    verdict = F.coalesce(
        _metadata_verdict(settings),
        F.when(problem != MISSING_COLUMN, problem),
        F.when(~is_wide(settings) & F.col("n_lines").isNull(), EMPTY_AFTER_CLEAN),
        problem,
        F.nvl2("n_lines", content_rejection_reason(), F.lit(BAD_DATE)),
        F.lit(ACCEPTED),
    )
    validated = (
        arrivals.join(
            profile_files(select_data_lines(extracted), settings), FILE_KEY, "left"
        )
        .join(problems, FILE_KEY, "left")
        .withColumn("verdict", verdict)
    )
    detail = (
        F.when(F.col("verdict") == BAD_DATE, F.col("bad_date_cell"))
        .when(F.col("verdict") == BAD_SALES, F.col("bad_sales_cell"))
        .otherwise(F.col("seen"))
    )
    output_columns = [*arrivals.columns, "verdict", *_accepted_only_columns().values()]
    return validated.select(*output_columns, detail.alias("detail"))


def reject_unmatched(
    verdicts: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Reject accepted files that contain a barcode with no matching product."""
    match_counts = count_matches(filter_accepted_rows(lines, verdicts), products)
    strict_results = match_counts.select(*FILE_KEY, "strict_ok")
    verdict = F.when(~F.col("strict_ok"), UNMATCHED_PRODUCTS).otherwise(
        F.col("verdict")
    )
    validated = verdicts.join(strict_results, FILE_KEY, "left").withColumn(
        "verdict", verdict
    )
    return validated.withColumns(_accepted_only_columns()).select(*verdicts.columns)


def accepted(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("verdict") == ACCEPTED)


def filter_accepted_rows(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows that belong to accepted files."""
    return df.join(accepted(verdicts), FILE_KEY, "left_semi")


def filter_rejected_files(verdicts: DataFrame) -> DataFrame:
    """Return rejected files. Duplicates and files of unconfigured vendors count as skipped."""
    return verdicts.filter(~F.col("verdict").isin(ACCEPTED, DUPLICATE, UNCONFIGURED))


def _metadata_verdict(settings: Settings) -> Column:
    return (
        F.when(F.col("is_repeat"), DUPLICATE)
        .when(
            ~F.col("vendor").isin(settings.configured_vendors(*LAYOUTS)), UNCONFIGURED
        )
        .when(
            ~extension(F.col("file_name")).isin(*settings.formats), UNSUPPORTED_FORMAT
        )
    )


def _accepted_only_columns() -> dict[str, Column]:
    is_accepted = F.col("verdict") == ACCEPTED
    defaults = {"n_lines": 0, "n_kept": 0, "latest_at": None, "week_ending": None}
    return {
        name: F.when(is_accepted, F.col(name)).otherwise(default).alias(name)
        for name, default in defaults.items()
    }
