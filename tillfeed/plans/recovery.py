"""Report errors in rejected files and reprocess the recoverable ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.measures import as_money, as_quantity
from tillfeed.operators import conform, layouts, validation
from tillfeed.operators.faults import file_faults
from tillfeed.operators.headers import find_barcode_headers
from tillfeed.operators.matching import require_products
from tillfeed.plans.feeds import assign_files_to_batch, read_file_grids, publish_files
from tillfeed.schemas import DIM_PRODUCT, FILE_KEY
from tillfeed.scratch import materialize, materialize_all, scratch_scope
from tillfeed.settings import Settings
from tillfeed.sinks import tables
from tillfeed.sinks.keyed import KeyedTable
from tillfeed.sinks.lake import Batch, Lake
from tillfeed.sinks.star import StarSchema
from tillfeed.sources.grids import iter_grid_passes
from tillfeed.sources.objects import LandedFiles

# Tried in order, so day-first formats apply only when month-first parsing fails.
DATE_FORMATS = (
    "yyyy/M/d",
    "d-MMM-yyyy",
    "M-d-yyyy",
    "M.d.yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
)
RECOVERABLE_VERDICTS = (
    layouts.NO_HEADER,
    layouts.NO_MAPPED_COLUMN,
    layouts.MISSING_COLUMN,
    conform.BAD_DATE,
)


def publish_quarantine_faults(lake: Lake, settings: Settings) -> None:
    """Publish file errors for each batch of quarantined files that has no error report yet."""
    for batch in lake.pending(tables.QUARANTINE.folder, tables.FILE_ERRORS.folder):
        with scratch_scope(lake.spark):
            blocks = materialize_all(iter_grid_passes(batch.read(tables.QUARANTINE)))
            batch.append(tables.FILE_ERRORS, file_faults(blocks, settings))


def recoveries(lake: Lake) -> KeyedTable:
    """Return the table holding the latest recovery outcome for each file."""
    return KeyedTable(lake, tables.RECOVERED_FILES, ["file_id"])


def recover_files(
    batch: Batch,
    files: LandedFiles,
    verdicts: DataFrame,
    star: StarSchema,
    settings: Settings,
    extra_date_formats: Sequence[str] = DATE_FORMATS,
) -> None:
    """Revalidate files with a verdict in ``RECOVERABLE_VERDICTS`` and transform those that pass."""
    if batch.holds(tables.TRANSFORMED_MARKER):
        return
    require_products(star.read(DIM_PRODUCT))
    formats = (*settings.date_formats, *extra_date_formats)
    settings = replace(settings, date_formats=formats, retry_rejected=True)
    formats_col = F.lit(list(formats)).cast("array<string>")

    is_finalized = (F.col("verdict") == validation.ACCEPTED) | (
        F.col("date_formats") == formats_col
    )
    pending_files = (
        verdicts.filter(F.col("verdict").isin(*RECOVERABLE_VERDICTS))
        .join(
            recoveries(batch.lake).read().filter(is_finalized), "file_id", "left_anti"
        )
        .select(*FILE_KEY, F.col("verdict").alias("old_verdict"))
    )
    arrivals = assign_files_to_batch(batch, replace(files, ids=pending_files), settings)
    if not batch.total(tables.ARRIVALS):
        return
    blocks = materialize_all(
        df.drop("head") for df in read_file_grids(arrivals, files, settings)
    )
    headers = materialize(find_barcode_headers(blocks, settings))
    blocks_with_headers = blocks.join(headers, "file_id", "left")
    extracted = materialize(
        layouts.extract_lines_below_header(blocks_with_headers, settings)
    )
    new_verdicts = materialize(validation.validate_files(arrivals, extracted, settings))
    lines = layouts.select_data_lines(extracted)

    outcomes = (
        new_verdicts.join(pending_files, FILE_KEY)
        .join(headers, "file_id", "left")
        .join(_compute_line_totals(lines, new_verdicts, settings), "file_id", "left")
        .withColumns({"n_lines": F.col("n_kept"), "date_formats": formats_col})
    )
    recoveries(batch.lake).upsert(batch, outcomes)
    publish_files(batch, files, new_verdicts, lines, star, settings)


def _compute_line_totals(
    lines: DataFrame, verdicts: DataFrame, settings: Settings
) -> DataFrame:
    accepted_lines = conform.assign_week_ending(
        lines, validation.accepted(verdicts), settings
    )
    return (
        conform.conform_measures(accepted_lines, settings)
        .groupBy("file_id")
        .agg(
            F.sum(as_quantity(F.col("eq_units"))).alias("line_qty"),
            F.sum(as_money(F.col("sales"))).alias("line_sales"),
        )
    )
