"""Find record boundaries in a byte range of a CSV file without parsing its fields.

Each range is aligned to line boundaries. Its first line then either starts a record or continues a
quoted field, so this quote state is all that is needed from the preceding bytes.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

from tillfeed.codecs.blocks import (
    HEAD_ROWS,
    RowBlock,
    chunk_into_blocks,
    format_error,
    drop_empty_rows,
)
from tillfeed.codecs.delimited import UNCLOSED_QUOTE_MESSAGE, read_csv_rows

# A quote only opens a field as its first character. The group is empty if the field is unclosed.
_QUOTED_FIELD = re.compile(rb'"(?<![^,\n]")[^"]*(?:""[^"]*)*("?)')
_RECORD_START = re.compile(rb"\n(?!\r?\n|\Z)")


class RangeScan(NamedTuple):
    """The result of scanning a range with a given initial quote state."""

    ends_quoted: bool
    n_records: int
    # File offsets of the range's first records, enough to locate the end of the head rows.
    starts: list[int]


class CsvSplit(NamedTuple):
    """A split of complete records plus the file's head rows as bytes, or the file's ``error``."""

    first_row: int = 0
    records: bytes = b""
    head_records: bytes = b""
    error: str | None = None


def read_line_aligned_range(file: BinaryIO, start: int, size: int) -> tuple[int, bytes]:
    """Return the offset and bytes of the lines that follow a line feed within the range.

    The first range also includes the file's first line. Raises ``ValueError`` on invalid UTF-8.
    """
    file.seek(start)
    lines = file.read(size)
    skipped_bytes = lines.find(b"\n") + 1 if start else 0
    if start and not skipped_bytes:
        return start, b""
    lines = lines[skipped_bytes:] + file.readline()
    lines.decode()
    if not start and lines.startswith(codecs.BOM_UTF8):
        return len(codecs.BOM_UTF8), lines.removeprefix(codecs.BOM_UTF8)
    return start + skipped_bytes, lines


def scan_range(offset: int, lines: bytes, starts_quoted: bool) -> RangeScan:
    """Count the records that start in a line-aligned range, ignoring empty lines."""
    prefix = b'"' if starts_quoted else b"\n"
    text, in_quotes = prefix + lines, False
    masked = bytearray(text)
    for field in _QUOTED_FIELD.finditer(text):
        in_quotes = not field[1]
        if b"\n" in field[0]:
            masked[field.start() : field.end()] = field[0].replace(b"\n", b" ")
    starts = np.fromiter(
        (match.end() for match in _RECORD_START.finditer(masked)), np.int64
    )
    return RangeScan(
        in_quotes, len(starts), (starts[: HEAD_ROWS + 1] + offset - 1).tolist()
    )


def cut(content: bytes, range_bytes: int) -> Iterator[CsvSplit]:
    """Split an in-memory file at record boundaries, carrying the quote state from range to range."""
    file = io.BytesIO(content)
    in_quotes = False
    n_records = 0
    boundaries, head_end = [(0, 0)], 0
    try:
        for start in range(0, len(content), range_bytes):
            in_quotes, count, starts = scan_range(
                *read_line_aligned_range(file, start, range_bytes), in_quotes
            )
            if n_records <= HEAD_ROWS < n_records + count:
                head_end = starts[HEAD_ROWS - n_records]
            if count and n_records >= HEAD_ROWS:
                boundaries.append((starts[0], n_records))
            n_records += count
        if in_quotes:
            raise ValueError(UNCLOSED_QUOTE_MESSAGE % (n_records - 1))
    except ValueError as error:
        yield CsvSplit(error=format_error(error))
        return
    for (start, first_row), (end, _) in zip(
        boundaries, [*boundaries[1:], (len(content), n_records)]
    ):
        yield CsvSplit(first_row, content[start:end], content[:head_end])


def read_first_block(
    content: bytes, range_bytes: int, missing: frozenset[str]
) -> RowBlock:
    """Return the first block ``read_blocks`` would yield. The rest is validated but not parsed."""
    error = next(cut(content, range_bytes)).error
    if error:
        return RowBlock([], error=error)
    return next(chunk_into_blocks(drop_empty_rows(read_csv_rows(content), missing)))


def read_split_blocks(split: CsvSplit, missing: frozenset[str]) -> Iterator[RowBlock]:
    """Parse one split into its portion of the ``read_blocks`` output for the whole file."""
    if split.error:
        return iter([RowBlock([], error=split.error)])
    if not split.first_row:
        return chunk_into_blocks(drop_empty_rows(read_csv_rows(split.records), missing))
    head = list(drop_empty_rows(read_csv_rows(split.head_records), missing))
    # Prepend an empty line so that BOM bytes at the start of the split are read as data.
    rows = read_csv_rows(b"\n" + split.records, split.first_row)
    return chunk_into_blocks(drop_empty_rows(rows, missing), head)
