"""Read CSV files and workbooks with unknown schemas as grids of cells indexed by position."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillfeed.codecs.batches import flat_map_rows
from tillfeed.codecs.blocks import (
    BLOCK_DDL,
    HEAD_ROWS,
    RowBlock,
    block_bytes,
    read_blocks,
)
from tillfeed.codecs.csv_ranges import read_first_block
from tillfeed.codecs.store import FileStore
from tillfeed.functions.paths import extension
from tillfeed.sources import long_csv

# Strings that represent null in spreadsheets and DataFrame exports.
NULL_MARKERS = frozenset(
    ("", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None")
    + ("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")
)


def read_grid_blocks(
    files: DataFrame, missing: frozenset[str] = NULL_MARKERS
) -> DataFrame:
    """Parse each file's ``content`` into row blocks, based on its ``file_name`` extension.

    Every block includes its file's first rows, so headers are detected and applied without a
    shuffle. An unreadable file yields one empty block with an ``error``. Other columns pass through.
    """
    return _parse_files(files, lambda ext, content: read_blocks(ext, content, missing))


def read_stored_blocks(
    manifest: DataFrame, store: FileStore, missing: frozenset[str]
) -> DataFrame:
    """Like ``read_grid_blocks``, for rows with a ``path`` instead of content.

    Each task reads one file at a time, so raw bytes never enter a DataFrame or build up in memory.
    """

    def read(ext: str, path: str) -> Iterable[RowBlock]:
        return read_blocks(ext, store.read(path), missing)

    return _parse_files(manifest, read, "path")


def read_first_blocks(files: DataFrame) -> DataFrame:
    """Return each file's first grid block, parsing only the start of large CSV files."""
    range_bytes = long_csv.RANGE_BYTES

    def parse_first_block(ext: str, content: bytes) -> Iterable[RowBlock]:
        if ext == "csv" and content:
            return [read_first_block(content, range_bytes, NULL_MARKERS)]
        return islice(read_blocks(ext, content, NULL_MARKERS), 1)

    return _parse_files(files, parse_first_block)


def iter_grid_passes(
    files: DataFrame, missing: frozenset[str] = NULL_MARKERS
) -> Iterator[DataFrame]:
    """Like ``read_grid_blocks``, but split large CSV files across tasks. Requires a ``file_id``.

    Payload sizes are unknown until scanned, so the first pass parses all other files and records
    the id range of the large CSV files. A second pass follows only if there are any. Write each
    pass before requesting the next, as ``materialize_all`` and ``Batch.append`` do.
    """
    size = F.octet_length("content")
    is_large = long_csv.is_long_csv(size)
    observation = Observation()
    large_file_id = F.when(is_large, F.col("file_id"))
    aggregates = [
        F.sum(F.when(is_large, size)).alias("bytes"),
        F.min(large_file_id).alias("low"),
        F.max(large_file_id).alias("high"),
    ]
    yield read_grid_blocks(
        files.observe(observation, *aggregates).filter(~is_large), missing
    )
    metrics = None
    # The observation is lost if Spark eliminates a join because this pass produced no rows.
    with suppress(Py4JJavaError):
        metrics = observation.get
    metrics = metrics or files.agg(*aggregates).first()
    if metrics["bytes"]:
        large_files = files.filter(
            F.col("file_id").between(metrics["low"], metrics["high"]) & is_large
        )
        yield long_csv.read_payloads(large_files, metrics["bytes"], missing)


def filter_by_extension(files: DataFrame, *extensions: str) -> DataFrame:
    return files.filter(extension(F.col("file_name")).isin(*extensions))


def file_head_rows() -> Column:
    """Return the first non-empty rows of the file that a block belongs to."""
    return F.coalesce("head", F.slice("rows", 1, HEAD_ROWS))


def filter_first_blocks(blocks: DataFrame) -> DataFrame:
    """Return the first block of each non-empty file."""
    return blocks.filter(F.col("head").isNull() & (F.size("rows") > 0))


def explode_grid_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-null cell, plus one ``error`` row per unreadable file."""
    passthrough_cols = ["file_id", "repaired", "error"]
    return (
        blocks.select(*passthrough_cols, F.inline_outer("rows"))
        .select(
            *passthrough_cols,
            "row_idx",
            F.posexplode_outer("cells").alias("col_idx", "cell"),
        )
        .filter(F.col("cell").isNotNull() | F.col("error").isNotNull())
    )


def _parse_files(
    files: DataFrame,
    read: Callable[..., Iterable[RowBlock]],
    source_col: str = "content",
) -> DataFrame:
    with_extension = files.withColumn("extension", extension(F.col("file_name")))
    return flat_map_rows(
        with_extension, read, ["extension", source_col], BLOCK_DDL, block_bytes
    )
