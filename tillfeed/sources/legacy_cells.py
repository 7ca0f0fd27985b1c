"""Read binary ``.xls`` workbooks into a DataFrame with one row per cell.

A workbook is a set of normalized tables: cells reference shared strings or styles, and styles
reference number formats. Tasks only parse these records, and joins resolve the references. Each
shared string is therefore serialized once, however many cells use it, and the cells of a large
workbook can be distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.codecs.batches import flat_map_rows
from tillfeed.codecs.blocks import format_error
from tillfeed.codecs.legacy_workbook import format_cell_number, read_sheet
from tillfeed.codecs.workbook import (
    BUILT_IN_DATE_FORMATS,
    EXCEL_EPOCH_1900,
    EXCEL_EPOCH_1904,
)
from tillfeed.scratch import materialize
from tillfeed.sources.grids import NULL_MARKERS

# Record kinds for cells, followed by those for lookup entries and parse errors.
_CELL_KINDS = _TEXT, _SHARED_TEXT, _NUMBER = "text", "shared_text", "number"
_STRING = "string"
_STYLE = "style"
_FORMAT = "format"
_ERROR = "error"
_RECORD_DDL = (
    "kind string, ref int, text string, row_idx bigint, col_idx int, format_id int,"
    " from_1904 boolean"
)
_SECONDS_PER_DAY = 86_400


class _Record(NamedTuple):
    kind: str
    # Index of a string or style in its lookup table. For a cell, the index it references.
    ref: int | None = None
    text: str | None = None
    row_idx: int | None = None
    col_idx: int | None = None
    format_id: int | None = None
    from_1904: bool | None = None


def read_legacy_cells(
    files: DataFrame, missing: frozenset[str] = NULL_MARKERS
) -> DataFrame:
    """Return each ``cell`` of the first sheet with its ``row_idx`` and ``col_idx``.

    ``files`` must have a unique ``file_id`` and a ``content`` column. Cells whose value is in
    ``missing`` are dropped. An unreadable file produces a single ``error`` row and no cells.
    """
    payloads = files.select("file_id", "content")
    kind = F.col("kind")
    records = materialize(
        flat_map_rows(
            payloads,
            _parse_records,
            ["content"],
            _RECORD_DDL,
            lambda r: len(r.text or ""),
        )
    )
    shared_strings = records.filter(kind == _STRING).select(
        "file_id",
        "ref",
        F.lit(_SHARED_TEXT).alias("kind"),
        F.col("text").alias("shared"),
    )
    date_styles = _date_styles(records).withColumn("kind", F.lit(_NUMBER))
    date_text = format_serial_date(F.col("text").try_cast("double"), F.col("day_zero"))
    cell = F.when(kind != _ERROR, F.coalesce("shared", date_text, "text")).alias("cell")
    error = F.when(kind == _ERROR, F.col("text")).alias("error")
    return (
        records.filter(kind.isin(*_CELL_KINDS, _ERROR))
        .join(
            shared_strings.unionByName(date_styles, True),
            ["file_id", "kind", "ref"],
            "left",
        )
        .select("file_id", "row_idx", "col_idx", cell, error)
        .filter(~F.col("cell").isin(sorted(missing)) | F.col("error").isNotNull())
    )


def format_serial_date(serial: Column, epoch_ordinal: Column) -> Column:
    """Format a serial date (days since ``epoch_ordinal``) as ``yyyy-MM-dd HH:mm:ss``.

    Returns null for dates outside the range that ``datetime`` supports.
    """
    seconds = (epoch_ordinal.cast("double") - 1) * _SECONDS_PER_DAY + F.rint(
        serial * _SECONDS_PER_DAY
    )
    int_seconds = seconds.cast("long")
    days = F.floor(int_seconds / _SECONDS_PER_DAY).cast("int")
    secs = int_seconds % _SECONDS_PER_DAY
    min_timestamp = F.lit(datetime.min.isoformat()).cast("timestamp_ntz")
    timestamp = min_timestamp + F.make_dt_interval(days, secs=secs)
    in_range = seconds.between(0, datetime.max.toordinal() * _SECONDS_PER_DAY - 1)
    return F.when(in_range, timestamp.cast("string"))


def _date_styles(records: DataFrame) -> DataFrame:
    """Return the styles that format numbers as dates, with the workbook's epoch as an ordinal."""
    styles, formats = (
        records.filter(F.col("kind") == kind) for kind in (_STYLE, _FORMAT)
    )
    join_keys = ["file_id", "format_id"]
    epoch_ordinal = F.when(F.col("from_1904"), EXCEL_EPOCH_1904.toordinal()).otherwise(
        EXCEL_EPOCH_1900.toordinal()
    )
    return (
        styles.drop("text")
        .join(formats.select(*join_keys, "text"), join_keys, "left")
        .filter(
            F.col("format_id").isin(*BUILT_IN_DATE_FORMATS)
            | F.lower("text").contains("yy")
        )
        .select("file_id", "ref", epoch_ordinal.alias("day_zero"))
    )


def _parse_records(content: bytes) -> Iterator[_Record]:
    try:
        sheet = read_sheet(content)
    except MemoryError:
        raise
    except Exception as error:
        yield _Record(_ERROR, text=format_error(error))
        return
    for index, text in enumerate(sheet.shared):
        yield _Record(_STRING, index, text)
    for index, format_id in enumerate(sheet.styles):
        yield _Record(_STYLE, index, format_id=format_id, from_1904=sheet.from_1904)
    for format_id, format_code in sheet.formats.items():
        yield _Record(_FORMAT, text=format_code, format_id=format_id)
    for position, (style, value) in sheet.cells.items():
        if isinstance(value, float):
            yield _Record(_NUMBER, style, format_cell_number(value), *position)
        elif isinstance(value, int):
            yield _Record(_SHARED_TEXT, value, None, *position)
        else:
            yield _Record(_TEXT, None, value, *position)
