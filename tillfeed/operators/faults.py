"""Cell-level validation errors for rejected files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.constants import typed_literal
from tillfeed.operators import conform, layouts, validation
from tillfeed.operators.headers import with_header
from tillfeed.schemas import FILE_KEY
from tillfeed.settings import Settings

ADVICE = {
    validation.UNSUPPORTED_FORMAT: "Files of this format are not read.",
    layouts.UNREADABLE: "The file cannot be opened.",
    layouts.NO_HEADER: "No header row was found above the sales.",
    layouts.NO_MAPPED_COLUMN: "The header has none of the agreed columns.",
    validation.EMPTY_AFTER_CLEAN: "There are no sales below the header.",
    layouts.MISSING_COLUMN: "A required column is missing.",
    conform.BAD_DATE: "A date cannot be read, or there is none.",
    conform.BAD_SALES: "An amount of money is not a plain number.",
    validation.UNMATCHED_PRODUCTS: "A barcode belongs to no listed product.",
}


def file_faults(blocks: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per validation error in the rejected files.

    ``blocks`` holds the materialized blocks of those files, with their rejection ``reason``. An
    error refers to an invalid cell, a missing column, or the whole file, in which case ``field`` is
    empty. ``row_idx`` and ``col_idx`` are -1 for errors that do not refer to a cell.
    """
    reason = F.col("reason")
    blocks_with_header = with_header(
        blocks.withColumn("is_first", F.isnull("head")), settings
    )
    read_error = F.when(reason == layouts.UNREADABLE, F.col("error"))
    file_errors = layouts.with_column_positions(
        blocks_with_header.filter("is_first"), settings
    ).select(
        *FILE_KEY,
        reason.alias("verdict"),
        F.array_join("header", "|").alias("header"),
        F.coalesce(
            read_error, typed_literal(ADVICE, "map<string,string>")[reason]
        ).alias("message"),
        F.explode_outer(
            F.when(reason == layouts.MISSING_COLUMN, F.col("lacking"))
        ).alias("lacked"),
    )
    date_lines = _trace_rejected_lines(
        blocks_with_header, conform.BAD_DATE, "trans_date", settings
    )
    date_lines = conform.with_sold_at(date_lines, settings)
    sales_lines = _trace_rejected_lines(
        blocks_with_header, conform.BAD_SALES, "sales", settings
    )
    cell_errors = date_lines.filter(conform.has_bad_date()).select("fault.*").distinct()
    cell_errors = cell_errors.union(
        sales_lines.filter(conform.has_bad_sales(settings)).select("fault.*")
    )
    errors = file_errors.join(cell_errors, "file_id", "left").fillna(
        {"row_idx": -1, "col_idx": -1}
    )
    return errors.withColumn("field", F.coalesce("field", "lacked", F.lit("")))


def _trace_rejected_lines(
    blocks_with_header: DataFrame, reason: str, field: str, settings: Settings
) -> DataFrame:
    """Return the lines of files rejected for ``reason``, with ``field``'s source cell as ``fault``."""
    lines = layouts.extract_lines_below_header(
        blocks_with_header.filter(F.col("reason") == reason), settings, [field]
    )
    source_cell = F.struct("file_id", F.lit(field).alias("field"), f"{field}_source.*")
    return layouts.select_data_lines(lines).withColumn("fault", source_cell)
