"""Jobs that process landed feed files, from raw bytes to canonical rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.functions.paths import base_name, extension
from tillfeed.operators.alerts import file_events
from tillfeed.operators.headers import detect_header_changes, list_headers
from tillfeed.operators.layouts import WIDE_COLUMNS, extract_lines, select_data_lines
from tillfeed.operators.profiling import profile_columns
from tillfeed.operators.validation import with_first_delivery
from tillfeed.parallel import repartition_small_scan
from tillfeed.plans import feeds, recovery
from tillfeed.schemas import (
    BATCH_ID,
    DIM_CITY,
    DIM_PRODUCT,
    FILE_KEY,
    LEGACY_OBJECTS,
    LINE_COLUMNS,
    PLACE_COLUMNS,
    STORED_OBJECTS,
    Table,
)
from tillfeed.scratch import materialize, materialize_all
from tillfeed.settings import LONG, SYNDICATED, WIDE, Settings
from tillfeed.sinks import tables
from tillfeed.sinks.lake import Lake
from tillfeed.sinks.star import StarSchema
from tillfeed.sources import objects
from tillfeed.sources.grids import (
    explode_grid_cells,
    iter_grid_passes,
    filter_by_extension,
    read_first_blocks,
)
from tillfeed.sources.inputs import InputReader
from tillfeed.sources.legacy_cells import read_legacy_cells

# Job outputs identify a file in the object store by its object ID, and a line by its row index.
_STORE_NAMES = {
    "file_id": "object_id",
    "first_file_id": "first_object_id",
    "line_no": "row_idx",
}
_LINE = ("object_id", "row_idx")
_BOOKING = ("vendor", "trans_date", "week_ending")
_PRODUCT = ("product", "product_upc", "prod_id")
_MEASURES = ("match_tier", "eq_units", "sales")


def latest_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest object per prefix, as a fallback for arrival events that specify none."""
    return objects.get_latest_per_prefix(
        InputReader(spark, data_dir).read(STORED_OBJECTS)
    )


def catalog_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed files with their path metadata, linking duplicates to the first delivery."""
    listing = objects.filter_landing_objects(
        InputReader(spark, data_dir).read(STORED_OBJECTS)
    ).drop("content")
    file_name = F.col("file_name")
    return _select_output_columns(
        with_first_delivery(materialize(listing)),
        "object_id",
        "vendor",
        "batch_label",
        "file_name",
        base_name(file_name).alias("base_name"),
        extension(file_name).alias("extension"),
        "size_bytes",
        "sha256",
        "first_object_id",
    )


def read_csv_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read landed CSV files of any layout as one row per cell, and record unreadable files."""
    cells = _read_cells(InputReader(spark, data_dir), out_dir, "csv")
    return _select_output_columns(cells, "object_id", "row_idx", "col_idx", "cell")


def read_workbook_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of landed workbooks as one row per cell, and record unreadable files.

    ``repaired`` flags workbooks whose sheet list is missing.
    """
    cells = _read_cells(InputReader(spark, data_dir), out_dir, "xlsx")
    return _select_output_columns(
        cells, "object_id", "row_idx", "col_idx", "cell", "repaired"
    )


def read_legacy_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of landed binary ``.xls`` workbooks as one row per cell.

    Both object stores are read, and ``source`` identifies which one each file came from. An
    unreadable file produces a single row with ``error`` set and row and column indexes of -1.
    """
    legacy_cells, current_cells = (
        _read_legacy_cells(InputReader(spark, data_dir), store).select(
            F.lit(store.name).alias("source"), "*"
        )
        for store in (LEGACY_OBJECTS, STORED_OBJECTS)
    )
    return legacy_cells.union(current_cells).fillna({"row_idx": -1, "col_idx": -1})


def read_legacy_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read binary workbooks from ``legacy_objects`` only, as cells or one error row per file."""
    return _read_legacy_cells(InputReader(spark, data_dir), LEGACY_OBJECTS)


def detect_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header row of each landed file, skipping any title lines."""
    headers = list_headers(
        read_first_blocks(
            _read_landed_files(InputReader(spark, data_dir), Settings.formats)
        )
    )
    return _select_output_columns(headers, "object_id", "header_idx", "header")


def map_feed_columns(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Map the lines of long and syndicated files to canonical columns, dropping total rows."""
    columns = (*_LINE, "vendor", *LINE_COLUMNS)
    return _extract_feed_lines(
        InputReader(spark, data_dir), (LONG, SYNDICATED), columns, options
    )


def unpivot_wide_weeks(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Unpivot files with one column per week into one line per store, item and week."""
    columns = (*_LINE, "col_idx", "vendor", *WIDE_COLUMNS)
    return _extract_feed_lines(InputReader(spark, data_dir), (WIDE,), columns, options)


def header_drift(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Detect schema drift in vendor files: missing mapped headers and new unmapped headers."""
    inputs = InputReader(spark, data_dir)
    settings = inputs.settings(**options)
    files = _read_feed_files(inputs, settings, LONG, SYNDICATED)
    return detect_header_changes(read_first_blocks(files), settings)


def validate_landed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Accept, skip or reject each landed file as a whole, and quarantine the rejected files.

    This is a dry run: its ledger is written to ``validation`` under ``out_dir``, separate from
    the ledger that the transforms use to track processed files.
    """
    inputs = InputReader(spark, data_dir)
    ledger = _run_validation(inputs, out_dir, inputs.settings(**options)).read(
        tables.FILE_LEDGER
    )
    return _select_output_columns(ledger, "object_id", "vendor", "verdict", "n_lines")


def file_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Validate new landed files and return each file's verdict as a JSON event."""
    inputs = InputReader(spark, data_dir)
    ledger = _run_validation(inputs, out_dir, inputs.settings(**options)).read(
        tables.FILE_LEDGER
    )
    return _select_output_columns(file_events(ledger), "*")


def explain_rejected_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """List every validation error in rejected files, with its cell, so the vendor can fix it.

    The errors are written alongside the quarantine output of ``validate_landed_files``.
    """
    inputs = InputReader(spark, data_dir)
    settings = inputs.settings(**options)
    lake = _run_validation(inputs, out_dir, settings)
    recovery.publish_quarantine_faults(lake, settings)
    return _select_output_columns(lake.read(tables.FILE_ERRORS).drop(BATCH_ID), "*")


def recover_rejected_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    more_date_formats: Sequence[str] = recovery.DATE_FORMATS,
    **options: Any,
) -> DataFrame:
    """Retry rejected files using the header with their barcode column and extra date formats.

    Files that pass are transformed like any accepted file. The rest stay in quarantine with an
    updated rejection reason. Each file is retried once per list of date formats.
    """
    inputs = InputReader(spark, data_dir)
    star = StarSchema(Lake(spark, out_dir), inputs.read)
    settings = inputs.settings(**options)
    verdicts = _run_validation(inputs, star.lake.root, settings).read(
        tables.FILE_LEDGER
    )
    files = objects.get_landed_files(inputs.read(STORED_OBJECTS))
    with star.lake.next_batch("recovery") as batch:
        recovery.recover_files(
            batch, files, verdicts, star, settings, more_date_formats
        )
    return _select_output_columns(
        recovery.recoveries(star.lake).read().drop("date_formats"), "*"
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns of each vendor's files, to help write its column mapping."""
    inputs = InputReader(spark, data_dir)
    files = objects.get_landed_files(inputs.read(STORED_OBJECTS))
    listing = filter_by_extension(files.listing(files.ids), *Settings.formats)
    first_deliveries = listing.groupBy(*objects.DELIVERY_KEY).agg(
        F.min("file_id").alias("file_id")
    )
    grid_passes = files.grids(materialize(first_deliveries))
    return profile_columns(grid_passes, inputs.read(DIM_PRODUCT), inputs.read(DIM_CITY))


def transform_long_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Transform daily store files into canonical rows and CSV, inserting any new stores."""
    rows = _transformed(InputReader(spark, data_dir), out_dir, LONG, options)
    store_columns = ("store_code", "store", *PLACE_COLUMNS)
    return _select_output_columns(
        rows, *_LINE, *_BOOKING, *store_columns, *_PRODUCT, *_MEASURES
    )


def transform_wide_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Transform the latest week of wide files into canonical rows, unless already loaded."""
    rows = _transformed(InputReader(spark, data_dir), out_dir, WIDE, options)
    store_columns = ("store_code", "store", "store_name", "city")
    return _select_output_columns(
        rows, *_LINE, "col_idx", *_BOOKING, *store_columns, *_PRODUCT, *_MEASURES
    )


def transform_syndicated_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Transform market panel files into canonical rows, inserting any new products first.

    ``known_prod_id`` is -1 for products that were added from feeds.
    """
    inputs = InputReader(spark, data_dir)
    lake = Lake(spark, out_dir)
    rows = _transformed(inputs, lake.root, SYNDICATED, options)
    added_products = (
        StarSchema(lake, inputs.read)
        .added(DIM_PRODUCT)
        .select("prod_id", F.lit(-1).alias("added"))
    )
    known_prod_id = F.coalesce("added", "prod_id").alias("known_prod_id")
    rows = rows.join(added_products, "prod_id", "left")
    return _select_output_columns(
        rows, *_LINE, *_BOOKING, "store_name", *_PRODUCT, known_prod_id, *_MEASURES
    )


def _select_output_columns(rows: DataFrame, *columns: Any) -> DataFrame:
    return rows.withColumnsRenamed(_STORE_NAMES).select(*columns)


def _read_landed_files(
    inputs: InputReader, formats: tuple[str, ...], store: Table = STORED_OBJECTS
) -> DataFrame:
    files = filter_by_extension(
        objects.filter_landing_objects(inputs.read(store)), *formats
    )
    return repartition_small_scan(
        files.select(*FILE_KEY, "file_name", "modified_at", "content"), "file_id"
    )


def _read_feed_files(
    inputs: InputReader, settings: Settings, *layouts: str
) -> DataFrame:
    vendors = settings.configured_vendors(*layouts)
    return _read_landed_files(inputs, settings.formats).filter(
        F.col("vendor").isin(vendors)
    )


def _extract_feed_lines(
    inputs: InputReader,
    layouts: Sequence[str],
    columns: Sequence[str],
    options: dict[str, Any],
) -> DataFrame:
    settings = inputs.settings(**options)
    grid_passes = iter_grid_passes(_read_feed_files(inputs, settings, *layouts))
    return materialize_all(
        _select_output_columns(
            select_data_lines(extract_lines(blocks, settings)), *columns
        )
        for blocks in grid_passes
    )


def _read_cells(
    inputs: InputReader, out_dir: str | None, file_format: str
) -> DataFrame:
    grid_passes = iter_grid_passes(_read_landed_files(inputs, (file_format,)))
    blocks = materialize_all(pass_blocks.drop("head") for pass_blocks in grid_passes)
    with Lake(inputs.spark, out_dir).next_batch(f"{file_format}_grid") as batch:
        batch.append(tables.UNREADABLE_FILES, blocks.filter(F.col("error").isNotNull()))
    return explode_grid_cells(blocks.filter(F.col("error").isNull()))


def _read_legacy_cells(inputs: InputReader, store: Table) -> DataFrame:
    cells = read_legacy_cells(_read_landed_files(inputs, ("xls",), store))
    return _select_output_columns(
        cells, "object_id", "row_idx", "col_idx", "cell", "error"
    )


def _run_validation(
    inputs: InputReader, out_dir: str | None, settings: Settings
) -> Lake:
    lake = Lake(inputs.spark, out_dir and f"{out_dir}/validation")
    files = objects.get_landed_files(inputs.read(STORED_OBJECTS))
    with lake.next_batch("validation") as batch:
        batch_files = feeds.assign_files_to_batch(batch, files, settings)
        verdicts, _ = feeds.parse_and_validate_files(batch_files, files, settings)
        feeds.record_verdicts(batch, files, verdicts)
    return lake


def _transformed(
    inputs: InputReader, out_dir: str | None, layout: str, options: dict[str, Any]
) -> DataFrame:
    lake = Lake(inputs.spark, out_dir)
    settings = inputs.settings(**options)
    landed_files = objects.get_landed_files(inputs.read(STORED_OBJECTS))
    files = landed_files.of_vendors(settings.vendors(layout))
    with lake.next_batch(f"{layout}_feed") as batch:
        feeds.transform_files(
            batch, files, StarSchema(lake, inputs.read), settings, [layout]
        )
    return lake.read(tables.CANONICAL_ROWS).filter(
        F.col("vendor").isin(settings.vendors(layout))
    )
