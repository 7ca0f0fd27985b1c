"""Read a tabular file as blocks of rows, so Spark row size does not grow with file size."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

from tillfeed.codecs.delimited import read_csv_rows
from tillfeed.codecs.legacy_workbook import read_xls_rows
from tillfeed.codecs.workbook import Workbook

BLOCK_ROWS = 1_000
HEAD_ROWS = 50
# Files within these block and cell-byte limits are buffered and parsed once; others are parsed twice.
HELD_BLOCKS = 128
HELD_BYTES = 8 << 20

_ROWS = "array<struct<row_idx:bigint,cells:array<string>>>"
BLOCK_DDL = f"rows {_ROWS}, head {_ROWS}, repaired boolean, error string"
_CELL_BYTES = 64

GridRow = tuple[int, tuple[str | None, ...]]


class RowBlock(NamedTuple):
    rows: list[GridRow]
    # The file's leading rows, set on every block except the first.
    head: list[GridRow] | None = None
    repaired: bool = False
    error: str | None = None


def read_blocks(
    extension: str, content: bytes, missing: frozenset[str]
) -> Iterator[RowBlock]:
    """Yield at least one block, replacing ``missing`` values with None and dropping all-null rows.

    A parse failure anywhere in the file yields a single empty block with ``error`` set.
    """
    try:
        blocks = _parse_blocks(extension, content, missing)
        buffered = list(_take_bufferable_blocks(blocks))
        exceeds_buffer = bool(deque(blocks, maxlen=1))
    except MemoryError:
        raise
    except Exception as error:
        yield RowBlock([], error=format_error(error))
    else:
        yield from (
            _parse_blocks(extension, content, missing) if exceeds_buffer else buffered
        )


def drop_empty_rows(
    raw_rows: Iterable[tuple[int, list[str]]], missing: frozenset[str]
) -> Iterator[GridRow]:
    null_map = dict.fromkeys(missing)
    return (
        (row_idx, tuple(map(null_map.get, cells, cells)))
        for row_idx, cells in raw_rows
        if not missing.issuperset(cells)
    )


def chunk_into_blocks(
    rows: Iterator[GridRow], head: list[GridRow] | None = None, repaired: bool = False
) -> Iterator[RowBlock]:
    """Group rows into blocks.

    If ``head`` is None, the rows are the start of the file and at least one block is yielded.
    """
    if head is None:
        first_block = list(islice(rows, BLOCK_ROWS))
        yield RowBlock(first_block, None, repaired)
        head = first_block[:HEAD_ROWS]
    while block := list(islice(rows, BLOCK_ROWS)):
        yield RowBlock(block, head, repaired)


def block_bytes(block: RowBlock) -> int:
    """Estimate a block's size in bytes, for batch sizing."""
    return _CELL_BYTES * sum(len(cells) for _, cells in block.rows)


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _take_bufferable_blocks(blocks: Iterator[RowBlock]) -> Iterator[RowBlock]:
    total_bytes = 0
    for block in islice(blocks, HELD_BLOCKS):
        yield block
        total_bytes += block_bytes(block)
        if total_bytes >= HELD_BYTES:
            return


def _parse_blocks(
    extension: str, content: bytes, missing: frozenset[str]
) -> Iterator[RowBlock]:
    repaired, raw_rows = _open_reader(extension, content)
    return chunk_into_blocks(drop_empty_rows(raw_rows, missing), None, repaired)


def _open_reader(
    extension: str, content: bytes
) -> tuple[bool, Iterator[tuple[int, list[str]]]]:
    if extension == "csv":
        return False, read_csv_rows(content)
    if extension == "xlsx":
        workbook = Workbook(content)
        return workbook.repaired, workbook.rows()
    if extension == "xls":
        return False, read_xls_rows(content)
    raise ValueError(f"no reader for .{extension} files")
