"""Convert vendor-specific grid layouts to feed lines with canonical column names.

Files with different headers share one DataFrame: header-dependent values are computed once per
block and then applied to the block's rows. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.text import or_empty, split_store_label, stripped
from tillfeed.operators.headers import mapped_headers, with_header
from tillfeed.schemas import FILE_KEY, LINE_COLUMNS
from tillfeed.settings import WIDE, FeedSpec, Settings

# Market panels use these headers for product attributes, regardless of the column mapping.
ATTRIBUTE_HEADERS = {"brand": "Brand", "flavor": "Flavor", "strength": "Strength"}
# An anchor cell that contains one of these words marks a total row.
TOTAL_WORDS = ("total", "grand")
# Header names that a column mapping uses to reference the fields of an unpivoted wide record.
WIDE_HEADERS = ["Week Label", "Sale", "Store_Code", "Store_Name", "Item", "UPC"]
WIDE_COLUMNS = (
    "trans_date",
    "store_code",
    "store_name",
    "city",
    "product",
    "product_upc",
    "sales",
    "eq_units",
)
# The first two columns of a wide file are the store label and the item, regardless of header.
_WIDE_FIXED_COLUMNS = 2

UNREADABLE = "unreadable"
NO_HEADER = "no_header"
NO_MAPPED_COLUMN = "no_mapped_column"
MISSING_COLUMN = "missing_column"


def is_wide(settings: Settings) -> Column:
    return F.col("vendor").isin(settings.vendors(WIDE))


def extract_lines(blocks_df: DataFrame, settings: Settings) -> DataFrame:
    """Convert blocks to feed lines, identified by ``line_no`` and, in wide files, ``col_idx``.

    Total rows are dropped from long and syndicated files; wide files are unpivoted to one line per
    week cell. If a file has a structural error, ``problem`` holds the error code and ``seen`` holds
    the reader's error or the header. Such a file also emits rows with a null ``line_no``, so the
    error is reported even if it has no data lines; see ``select_data_lines``.
    """
    return extract_lines_below_header(with_header(blocks_df, settings), settings)


def extract_lines_below_header(
    blocks_df: DataFrame, settings: Settings, lineage_columns: Sequence[str] = ()
) -> DataFrame:
    """Extract lines as ``extract_lines`` does, from blocks that already have their header.

    Each of ``lineage_columns`` also gets a ``NAME_source`` column with the position and text of
    its source cell.
    """
    is_wide_layout = is_wide(settings)
    cells = F.col("row.cells")
    anchor = F.lower(F.get(cells, F.col("anchor_idx")))
    is_sale = (stripped(anchor) != "") & ~anchor.rlike("|".join(TOTAL_WORDS))
    is_data_line = (F.col("row.row_idx") > F.col("header_idx")) & F.when(
        is_wide_layout, F.size("weeks") > 0
    ).otherwise(is_sale)
    is_error_row = F.col("problem").isNotNull() & (F.coalesce("place", F.lit(0)) == 0)
    rows_df = (
        with_column_positions(blocks_df, settings)
        .select("*", F.posexplode_outer("rows").alias("place", "row"))
        .withColumn("line_no", F.when(is_data_line, F.col("row.row_idx")))
        .filter(F.col("line_no").isNotNull() | is_error_row)
        .select("*", F.inline_outer("weeks"))
        .withColumn(
            "record", F.when(is_wide_layout, _wide_record(cells)).otherwise(cells)
        )
    )
    value_columns = [
        *map(_mapped_cell, LINE_COLUMNS),
        *(_source_cell(name, is_wide_layout) for name in lineage_columns),
    ]
    return rows_df.select(
        *FILE_KEY, "line_no", "col_idx", "problem", "seen", *value_columns
    )


def select_data_lines(extracted_df: DataFrame) -> DataFrame:
    return extracted_df.filter(F.col("line_no").isNotNull()).drop("problem", "seen")


def with_column_positions(blocks_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the positions of the canonical, anchor, barcode and week columns.

    ``lacking`` lists the required columns that are missing.
    """
    is_wide_layout = is_wide(settings)
    header = F.col("header")
    field_names = F.when(is_wide_layout, F.lit(WIDE_HEADERS)).otherwise(header)
    source_headers = settings.per_vendor(_source_headers, "array<string>")
    mapped_positions = F.transform(
        mapped_headers(settings), lambda name: _index_of(header, name)
    )
    trailing_headers = F.transform(
        header, lambda name, i: F.when(i >= _WIDE_FIXED_COLUMNS, name)
    )
    week_candidates = F.transform(
        trailing_headers,
        lambda name, i: F.struct(i.alias("col_idx"), name.alias("week")),
    )
    weeks = F.filter(
        week_candidates, lambda c: (c.week != "") & (c.col_idx != F.col("upc_idx"))
    )
    has_week = F.exists(
        week_candidates,
        lambda c: (c.week != "") & ~c.col_idx.eqNullSafe(F.col("upc_idx")),
    )
    missing_conditions = {
        "trans_date": _position("trans_date").isNull()
        | (is_wide_layout & ~has_week.eqNullSafe(True)),
        "product_upc": _position("product_upc").isNull()
        | (is_wide_layout & F.col("upc_idx").isNull()),
        "sales": _position("sales").isNull() & settings.unit_price().isNotNull(),
    }
    missing_columns = F.array(
        *(F.when(is_missing, name) for name, is_missing in missing_conditions.items())
    )
    error_code = (
        F.when(F.col("error").isNotNull(), UNREADABLE)
        .when(F.col("header_idx").isNull(), NO_HEADER)
        .when(~is_wide_layout & F.col("anchor_idx").isNull(), NO_MAPPED_COLUMN)
        .when(F.size("lacking") > 0, MISSING_COLUMN)
    )
    error_detail = F.coalesce("error", F.array_join(header, "|"))
    position_columns = {
        "positions": F.transform(
            source_headers, lambda name: _index_of(field_names, name)
        ),
        "anchor_idx": F.get(F.array_compact(mapped_positions), 0),
        "upc_idx": _index_of(trailing_headers, F.lit("UPC")),
    }
    return (
        blocks_df.withColumns(position_columns)
        .withColumn("weeks", F.when(is_wide_layout, weeks))
        .withColumn("lacking", F.array_compact(missing_columns))
        .withColumn("problem", error_code)
        .withColumn("seen", F.when(F.col("problem").isNotNull(), error_detail))
    )


def _source_headers(feed: FeedSpec) -> list[str | None]:
    if feed.layout == WIDE:
        return [
            feed.columns.get(name) if name in WIDE_COLUMNS else None
            for name in LINE_COLUMNS
        ]
    return [{**feed.columns, **ATTRIBUTE_HEADERS}.get(name) for name in LINE_COLUMNS]


def _wide_record(cells: Column) -> Column:
    """Build the record for one week cell of a wide row, in ``WIDE_HEADERS`` order."""
    store_code, store_name = split_store_label(F.get(cells, 0))
    sale = F.get(cells, F.col("col_idx"))
    barcode = F.get(cells, F.col("upc_idx"))
    return F.array("week", sale, store_code, store_name, F.get(cells, 1), barcode)


def _index_of(names: Column, name: Column) -> Column:
    position = F.array_position(names, name).cast("int")
    return F.when(position > 0, position - 1)


def _position(column: str) -> Column:
    return F.col("positions")[LINE_COLUMNS.index(column)]


def _mapped_cell(column: str) -> Column:
    position = _position(column)
    return F.when(position.isNotNull(), or_empty(F.get("record", position))).alias(
        column
    )


def _source_cell(column: str, is_wide_layout: Column) -> Column:
    position = _position(column)
    wide_col_indices = F.array(
        "col_idx", "col_idx", F.lit(0), F.lit(0), F.lit(1), "upc_idx"
    )
    col_idx = F.when(is_wide_layout, F.get(wide_col_indices, position)).otherwise(
        position
    )
    header_row = F.struct(
        F.col("header_idx").alias("row_idx"), F.col("header_cells").alias("cells")
    )
    is_week_label = is_wide_layout & (position == WIDE_HEADERS.index("Week Label"))
    row = F.when(is_week_label, header_row).otherwise(F.col("row"))
    cell = or_empty(F.get(row.cells, col_idx))
    source = F.struct(
        row.row_idx.alias("row_idx"), col_idx.alias("col_idx"), cell.alias("cell")
    )
    return source.alias(f"{column}_source")
