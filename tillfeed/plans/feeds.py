"""Transform landed files of any layout into canonical sales rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.dates import time_label
from tillfeed.functions.paths import base_name
from tillfeed.functions.text import non_empty
from tillfeed.operators import validation, weeks
from tillfeed.operators.alerts import file_events
from tillfeed.operators.conform import conform_measures, assign_week_ending
from tillfeed.operators.date_formats import normalize_dates
from tillfeed.operators.layouts import extract_lines, select_data_lines
from tillfeed.operators.matching import match_products, require_products
from tillfeed.operators.stores import count_store_mentions
from tillfeed.parallel import run_concurrently
from tillfeed.plans.dimensions import (
    extend_location_dimension,
    extend_product_dimension,
)
from tillfeed.plans.mail import publish_events
from tillfeed.schemas import DIM_LOCATION, DIM_PRODUCT, FACT_POS, FILE_KEY
from tillfeed.scratch import materialize, materialize_all
from tillfeed.settings import LAYOUTS, LONG, SYNDICATED, WIDE, Settings
from tillfeed.sinks import tables
from tillfeed.sinks.csv import PART_ROWS, write_sales_csv
from tillfeed.sinks.lake import Batch
from tillfeed.sinks.star import StarSchema
from tillfeed.sources.objects import DELIVERY_KEY, LandedFiles

_VERBATIM_COLUMNS = (
    "store_code",
    "store_name",
    "address",
    "city",
    "county",
    "state",
    "product",
)


def parse_and_validate_files(
    arrivals: DataFrame, files: LandedFiles, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Parse each new delivery once and return a verdict per file and the parsed data lines."""
    grid_passes = read_file_grids(arrivals, files, settings)
    extracted = materialize_all(
        extract_lines(blocks, settings) for blocks in grid_passes
    )
    if settings.infer_dates:
        extracted = normalize_dates(extracted, settings)
    return validation.validate_files(arrivals, extracted, settings), select_data_lines(
        extracted
    )


def read_file_grids(
    arrivals: DataFrame, files: LandedFiles, settings: Settings
) -> Iterable[DataFrame]:
    """Return the ``iter_grid_passes`` output for the arrivals that are eligible for parsing."""
    return files.grids(validation.filter_arrivals_to_parse(arrivals, settings))


def assign_files_to_batch(
    batch: Batch, files: LandedFiles, settings: Settings
) -> DataFrame:
    """Record which files belong to the batch and return them as arrivals.

    Files from earlier batches are skipped by id, so their content is not read again.
    """

    def find_processed_arrivals(df: DataFrame, keys: list[str]) -> DataFrame:
        previous_arrivals = batch.lake.recall(tables.ARRIVALS, df, keys)
        if settings.retry_rejected:
            return validation.filter_finalized_arrivals(
                previous_arrivals, batch.lake.read(tables.FILE_LEDGER)
            )
        return previous_arrivals

    def build_arrivals() -> DataFrame:
        ids = files.ids
        if batch.lake.has(tables.ARRIVALS):
            ids = materialize(
                ids.join(
                    find_processed_arrivals(ids, ["file_id"]), "file_id", "left_anti"
                )
            )
        listing = materialize(files.listing(ids))
        return validation.flag_duplicate_arrivals(
            listing, find_processed_arrivals(listing, DELIVERY_KEY)
        )

    return batch.append(tables.ARRIVALS, build_arrivals)


def record_verdicts(batch: Batch, files: LandedFiles, verdicts: DataFrame) -> None:
    """Publish the ledger and its events, and quarantine rejected files in full with the reason."""
    ledger = batch.append(tables.FILE_LEDGER, verdicts)
    rejected_files = validation.filter_rejected_files(ledger).select(
        *FILE_KEY, "file_name", F.col("verdict").alias("reason"), "detail"
    )
    run_concurrently(
        batch.spark,
        lambda: batch.append(tables.QUARANTINE, files.with_content(rejected_files)),
        lambda: publish_events(batch, tables.FILE_EVENTS_FOLDER, file_events(ledger)),
    )


def transform_files(
    batch: Batch,
    files: LandedFiles,
    star: StarSchema,
    settings: Settings,
    layouts: Collection[str] = LAYOUTS,
) -> None:
    """Validate new files, extend the dimensions from accepted ones, and publish rows and CSV.

    Products are inserted before barcode matching, so a panel file matches the ones it introduced.
    ``layouts`` lists the layouts present in the files; steps specific to other layouts are skipped.
    """
    if batch.holds(tables.TRANSFORMED_MARKER):
        return
    _, arrivals = run_concurrently(
        batch.spark,
        lambda: require_products(star.read(DIM_PRODUCT)),
        lambda: assign_files_to_batch(batch, files, settings),
    )
    # The first batch runs even without files, to create the tables. Later empty batches are skipped.
    if batch.total(tables.ARRIVALS) or not batch.lake.batch_ids(
        tables.TRANSFORMED_MARKER
    ):
        verdicts, lines = parse_and_validate_files(arrivals, files, settings)
        publish_files(
            batch, files, materialize(verdicts), lines, star, settings, layouts
        )


def publish_files(
    batch: Batch,
    files: LandedFiles,
    validated: DataFrame,
    lines: DataFrame,
    star: StarSchema,
    settings: Settings,
    layouts: Collection[str] = LAYOUTS,
) -> None:
    """Extend the dimensions and publish a batch's outputs from its materialized verdicts and lines."""
    verdicts = validated

    def extend_and_read_products() -> DataFrame:
        if SYNDICATED in layouts:
            extend_product_dimension(
                batch, star, validation.filter_accepted_rows(lines, validated), settings
            )
        return star.read(DIM_PRODUCT)

    if settings.reject_unmatched:
        verdicts = materialize(
            validation.reject_unmatched(validated, lines, extend_and_read_products())
        )

    def publish_rows() -> None:
        matched_lines, loadable_files = run_concurrently(
            batch.spark,
            lambda: match_products(lines, extend_and_read_products()),
            lambda: _filter_loadable_files(
                batch, validation.accepted(verdicts), star, settings, layouts
            ),
        )
        rows = batch.append(
            tables.CANONICAL_ROWS,
            _build_canonical_rows(matched_lines, loadable_files, settings),
        )
        _publish_csv(batch, rows)

    def extend_locations() -> None:
        if LONG in layouts or WIDE in layouts:
            mentions = validation.filter_accepted_rows(
                count_store_mentions(lines, settings), verdicts
            )
            extend_location_dimension(batch, star, mentions)

    run_concurrently(
        batch.spark,
        publish_rows,
        extend_locations,
        lambda: record_verdicts(batch, files, verdicts),
    )
    batch.mark(tables.TRANSFORMED_MARKER)


def _filter_loadable_files(
    batch: Batch,
    files: DataFrame,
    star: StarSchema,
    settings: Settings,
    layouts: Collection[str],
) -> DataFrame:
    """Drop wide files whose week is already in the source facts or claimed by another file."""
    if WIDE not in layouts:
        return files
    is_loaded = F.col("decision") == weeks.LOAD

    def build_week_decisions() -> DataFrame:
        facts = star.listed(FACT_POS)
        locations = star.listed(DIM_LOCATION)
        loaded_weeks = weeks.get_blocking_weeks(files, facts, locations, settings)
        claimed_weeks = batch.lake.read(tables.WEEK_DECISIONS).filter(is_loaded)
        return weeks.decide_week_loads(
            files, weeks.get_occupied_weeks(loaded_weeks, claimed_weeks), settings
        )

    decisions = batch.append(tables.WEEK_DECISIONS, build_week_decisions)
    return files.join(decisions.filter(~is_loaded), FILE_KEY, "left_anti")


def _build_canonical_rows(
    matched_lines: DataFrame, files: DataFrame, settings: Settings
) -> DataFrame:
    profiles = files.select(
        *FILE_KEY,
        "latest_at",
        "week_ending",
        F.coalesce("batch_label", time_label(F.col("modified_at"))).alias(
            "batch_label"
        ),
        base_name(F.col("file_name")).alias("base_name"),
    )
    return (
        conform_measures(
            assign_week_ending(matched_lines, profiles, settings), settings
        )
        .withColumns({name: non_empty(name) for name in _VERBATIM_COLUMNS})
        .withColumnRenamed("line_no", "row_idx")
    )


def _publish_csv(batch: Batch, rows: DataFrame) -> None:
    """Publish canonical rows as CSV by vendor, timestamp and base name.

    The file id is appended to the base name because different deliveries may share all three.
    """
    manifest = write_sales_csv(
        rows,
        batch.lake.path(tables.CANONICAL_CSV_FOLDER),
        name=F.concat_ws(".", "base_name", "file_id"),
        part=F.floor(F.col("row_idx") / PART_ROWS),
        order=["row_idx", "col_idx", "prod_id"],
    )
    batch.append(tables.CANONICAL_FILES, manifest)
