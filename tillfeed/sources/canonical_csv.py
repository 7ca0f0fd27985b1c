"""Read canonical CSV files into staging rows, resolving columns by each file's own header.

Spark's CSV source maps columns by position across files, which silently misaligns them when headers
differ, and it does not provide row numbers. The files are therefore read as grids instead.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.dates import parse_iso_date, parse_iso_timestamp
from tillfeed.functions.measures import parse_integer, parse_number
from tillfeed.functions.paths import second_segment
from tillfeed.functions.text import non_empty
from tillfeed.schemas import FILE_KEY, SALE_COLUMNS
from tillfeed.sources.grids import file_head_rows, iter_grid_passes
from tillfeed.sources.objects import CANONICAL_PREFIX, extract_file_metadata, under

_PARSERS = {
    "trans_date": parse_iso_timestamp,
    "week_ending": parse_iso_date,
    "prod_id": parse_integer,
    "eq_units": parse_number,
    "sales": parse_number,
}


def filter_canonical_objects(objects: DataFrame) -> DataFrame:
    """Filter to complete canonical CSV files, excluding temporary files from interrupted writes."""
    return under(objects, CANONICAL_PREFIX).filter(F.col("object_key").endswith(".csv"))


def canonical_files(csv_objects: DataFrame) -> DataFrame:
    return extract_file_metadata(csv_objects, vendor_in=second_segment)


def read_canonical_csv(files: DataFrame) -> Iterator[DataFrame]:
    """Return one DataFrame per pass of ``iter_grid_passes``, with a staging row per CSV record.

    Missing, empty and invalid fields become null. Headers match regardless of case and order;
    unknown headers and extra fields are ignored.
    """
    payloads = files.select(
        *FILE_KEY, F.col("modified_at").alias("loaded_at"), "file_name", "content"
    )
    return map(_to_staging_rows, iter_grid_passes(payloads, missing=frozenset()))


def _to_staging_rows(blocks: DataFrame) -> DataFrame:
    header = F.transform(
        F.get(file_head_rows(), 0).cells, lambda cell: F.lower(F.trim(cell))
    )
    positions = F.array(
        *(F.array_position("header", name) - 1 for name in SALE_COLUMNS)
    )
    fields = {
        name: F.trim(F.get("cells", F.col("positions")[i]))
        for i, name in enumerate(SALE_COLUMNS)
    }
    return (
        blocks.withColumn("header", header)
        .withColumn("positions", positions.cast("array<int>"))
        .select(*FILE_KEY, "loaded_at", "positions", F.inline("rows"))
        .filter(F.col("row_idx") > 0)
        .select(
            *FILE_KEY,
            "loaded_at",
            (F.col("row_idx") - 1).alias("row_idx"),
            *(field.alias(name) for name, field in fields.items()),
        )
        .withColumns(
            {name: _PARSERS.get(name, non_empty)(F.col(name)) for name in fields}
        )
    )
