"""Read large CSV files in parallel, with the same cells and row numbers as a sequential read.

Quoted fields can contain line breaks, so a task cannot find record boundaries from its own bytes
alone. The byte ranges are therefore scanned first, at a fraction of the cost of parsing them. The
scan locates the first record of each range, and a prefix sum gives that record's ``row_idx``. It
also detects a malformed file before any of its rows are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.codecs.batches import flat_map_rows
from tillfeed.codecs.blocks import (
    BLOCK_DDL,
    HEAD_ROWS,
    RowBlock,
    block_bytes,
    format_error,
)
from tillfeed.codecs.csv_ranges import (
    CsvSplit,
    RangeScan,
    cut,
    read_split_blocks,
    scan_range,
    read_line_aligned_range,
)
from tillfeed.codecs.delimited import UNCLOSED_QUOTE_MESSAGE
from tillfeed.codecs.store import FileStore
from tillfeed.functions.paths import extension

# Approximate size of one split. Files larger than two splits are read in parallel.
RANGE_BYTES = 4 << 20

_RANGES_PER_TASK = 16
_READING = "struct<ends_quoted: boolean, n_records: long, starts: array<long>>"


def is_long_csv(size_bytes: Column) -> Column:
    is_long = (size_bytes > 2 * RANGE_BYTES) & (extension(F.col("file_name")) == "csv")
    return is_long.eqNullSafe(True)


def read_payloads(
    files: DataFrame, total_bytes: int, missing: frozenset[str]
) -> DataFrame:
    """Parse rows with ``file_id`` and ``content`` into grid blocks, passing other columns through.

    A column value is always read in full, so the task that holds it scans and splits it. The splits
    are then repartitioned for parsing.
    """
    range_bytes = RANGE_BYTES
    splits = flat_map_rows(
        files,
        lambda content: (
            (idx, *split) for idx, split in enumerate(cut(content, range_bytes))
        ),
        ["content"],
        "number long, first_row long, records binary, head_records binary, error string",
        weigh=lambda split: len(split[2]) + len(split[3]),
    )
    return flat_map_rows(
        _partition_ranges(splits, total_bytes).drop("number"),
        lambda *split: read_split_blocks(CsvSplit(*split), missing),
        CsvSplit._fields,
        BLOCK_DDL,
        block_bytes,
    )


def read_files(
    manifest: DataFrame, store: FileStore, total_bytes: int, missing: frozenset[str]
) -> DataFrame:
    """Parse the files in a manifest of ``file_id``, ``path`` and ``size_bytes`` into grid blocks.

    Each task reads only its own byte ranges, so file contents are never shuffled and a file can be
    larger than any task's memory. Other columns are passed through.
    """
    range_bytes = RANGE_BYTES

    def scan_both_quote_states(path: str, range_idx: int) -> list[tuple]:
        try:
            with store.open(path) as file:
                lines = read_line_aligned_range(
                    file, range_idx * range_bytes, range_bytes
                )
        except UnicodeDecodeError as error:
            return [
                (path, range_idx, *[RangeScan(False, 0, [])] * 2, format_error(error))
            ]
        return [
            (path, range_idx, scan_range(*lines, False), scan_range(*lines, True), None)
        ]

    def parse_split(
        path: str,
        first_row: int,
        start: int,
        end: int,
        head_end: int,
        error: str | None,
    ) -> Iterator[RowBlock]:
        if error:
            return read_split_blocks(CsvSplit(error=error), missing)
        with store.open(path) as file:
            head = file.read(head_end)
            file.seek(start)
            return read_split_blocks(
                CsvSplit(first_row, file.read(end - start), head), missing
            )

    range_indices = F.sequence(F.lit(0), F.floor(F.col("size_bytes") / range_bytes))
    scans = flat_map_rows(
        _partition_ranges(
            manifest.withColumn("number", F.explode(range_indices)), total_bytes
        ),
        scan_both_quote_states,
        ["path", "number"],
        f"path string, number long, plain {_READING}, quoted {_READING}, error string",
    )
    span_cols = ["first_row", "start", "end", "head_end", "error"]
    splits = _partition_ranges(
        _resolve_record_spans(scans).select(*manifest.columns, "number", *span_cols),
        total_bytes,
    )
    splits = splits.drop("number", "size_bytes")
    return flat_map_rows(
        splits, parse_split, ["path", *span_cols], BLOCK_DDL, block_bytes
    )


def _resolve_record_spans(scans: DataFrame) -> DataFrame:
    """Resolve each range's initial quote state and derive byte spans aligned to record boundaries.

    Each range is scanned twice, as if starting outside and inside quotes. If both scans end in the
    same state, that fixes the initial state of the next range. Otherwise the range either preserves
    or flips its own initial state. A range therefore starts in the last known state, toggled once
    for each flip since then.
    """
    window = Window.partitionBy("file_id").orderBy("number")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opens_quote = F.col("plain.ends_quoted")
    stays_quoted = F.col("quoted.ends_quoted")

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value.cast("long")).over(preceding), F.lit(0))

    known_state = F.when(
        opens_quote == stays_quoted, opens_quote.cast("long") + F.col("flips")
    )
    parity = (
        F.coalesce(F.last(known_state, True).over(preceding), F.lit(0)) + F.col("flips")
    ) % 2
    last_scan = F.last(F.struct("first_row", "reading.*")).over(whole_file)
    quote_error = F.format_string(
        f"ValueError: {UNCLOSED_QUOTE_MESSAGE}",
        last_scan.first_row + last_scan.n_records - 1,
    )
    error = F.coalesce(
        F.first("error", True).over(whole_file),
        F.when(last_scan.ends_quoted, quote_error),
    )
    head_end = F.get(
        "reading.starts", F.greatest(HEAD_ROWS - F.col("first_row"), F.lit(-1))
    )
    is_first = F.col("number") == 0
    starts_split = (F.col("reading.n_records") > 0) & (F.col("first_row") >= HEAD_ROWS)
    return (
        scans.withColumn("flips", sum_preceding(opens_quote & ~stays_quoted))
        .withColumn(
            "reading", F.when(parity == 1, F.col("quoted")).otherwise(F.col("plain"))
        )
        .withColumn("first_row", sum_preceding(F.col("reading.n_records")))
        .withColumns({"error": error, "head_end": F.max(head_end).over(whole_file)})
        .fillna({"head_end": 0})
        .filter(is_first | (starts_split & F.col("error").isNull()))
        .withColumn("start", F.when(is_first, 0).otherwise(F.get("reading.starts", 0)))
        .withColumn("end", F.coalesce(F.lead("start").over(window), "size_bytes"))
    )


def _partition_ranges(ranges: DataFrame, total_bytes: int) -> DataFrame:
    """Distribute each file's ranges round-robin across partitions."""
    n_ranges = total_bytes // RANGE_BYTES + 1
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_ranges, parallelism), n_ranges // _RANGES_PER_TASK)
    partition_id = F.pmod(F.hash("file_id") + F.col("number"), F.lit(n_partitions))
    return ranges.repartitionById(n_partitions, partition_id.cast("int"))
