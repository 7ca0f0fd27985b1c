"""Minimal XLS (BIFF8) writer that covers only the records the tests need."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from struct import pack

PLAIN, BUILT_IN_DATE, CUSTOM_DATE = range(3)
_END, _FREE, _TABLE = -2, -1, -3


def record(record_type: int, data: bytes = b"") -> bytes:
    return pack("<HH", record_type, len(data)) + data


def wide_text(text: str) -> bytes:
    data = text.encode("utf-16-le")
    return pack("<HB", len(data) // 2, 1) + data


def encode_text_cells(rows: Iterable[Sequence[str]]) -> bytes:
    return b"".join(
        record(0x204, pack("<3H", row_idx, col_idx, PLAIN) + wide_text(cell))
        for row_idx, row in enumerate(rows)
        for col_idx, cell in enumerate(row)
    )


def build_xls_workbook(cell_records: bytes, global_records: bytes = b"") -> bytes:
    prefix = record(0x809, pack("<HH12x", 0x600, 5)) + global_records
    prefix += record(0x41E, pack("<H", 164) + wide_text("dd/mm/YY"))
    prefix += b"".join(
        record(0xE0, pack("<HH16x", 0, format_id)) for format_id in (0, 14, 164)
    )
    globals_stream = (
        prefix
        + record(0x85, pack("<IBBBB", len(prefix) + 17, 0, 0, 1, 0) + b"A")
        + record(0x0A)
    )
    return _build_compound_file(
        globals_stream
        + record(0x809, pack("<HH12x", 0x600, 16))
        + cell_records
        + record(0x0A)
    )


def _build_compound_file(stream: bytes) -> bytes:
    """Wrap a stream in an OLE2 compound file. Sectors 0-2 hold the FAT, directory and mini FAT."""

    def build_fat(leading_entries: list[int], chain_length: int) -> bytes:
        chain = [
            *leading_entries,
            *range(len(leading_entries) + 1, len(leading_entries) + chain_length),
            _END,
        ]
        return pack("<128i", *chain, *[_FREE] * (128 - len(chain)))

    def build_dir_entry(
        name: str, entry_type: int, child_id: int, start_sector: int, size: int
    ) -> bytes:
        metadata = pack(
            "<HBB3i", len(name) * 2 + 2, entry_type, 1, _FREE, _FREE, child_id
        )
        return (
            name.encode("utf-16-le").ljust(64, b"\0")
            + metadata
            + pack("<36xiQ", start_sector, size)
        )

    use_mini_stream = len(stream) < 4096
    n_sectors = -(-len(stream) // 512)
    header = bytes.fromhex("d0cf11e0a1b11ae1") + pack("<16x5H6x", 0x3E, 3, 0xFFFE, 9, 6)
    header += pack("<118i", 0, 1, 1, 0, 4096, 2, 1, _END, 0, 0, *[_FREE] * 108)
    directory = build_dir_entry(
        "Root Entry", 5, 1, *((3, n_sectors * 512) if use_mini_stream else (_END, 0))
    )
    directory += build_dir_entry(
        "Workbook", 2, _FREE, 0 if use_mini_stream else 3, len(stream)
    )
    mini_fat = build_fat([], n_sectors * 8 if use_mini_stream else 1)
    prefix = (
        header
        + build_fat([_TABLE, _END, _END], n_sectors)
        + directory.ljust(512, b"\0")
    )
    return prefix + mini_fat + stream.ljust(n_sectors * 512, b"\0")
