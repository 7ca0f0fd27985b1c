"""Read cell values from the first sheet of a binary ``.xls`` workbook (Excel 97 or later).

Record layouts follow Microsoft's open specifications [MS-CFB] and [MS-XLS].
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from struct import iter_unpack, pack, unpack, unpack_from
from typing import NamedTuple

from tillfeed.codecs.workbook import is_date_format, format_serial_date

_COMPOUND_FILE_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
_SMALL_STREAM_BYTES = 4096
_SMALL_SECTOR_BYTES = 64

# Record types.
_BOF = 0x809
_EOF = 0x0A
_CONTINUE = 0x3C
_PASSWORD = 0x2F
_DATE_1904 = 0x22
_FORMAT = 0x41E
_STYLE = 0xE0
_SHEET = 0x85
_SHARED_STRINGS = 0xFC
_SHARED_TEXT = 0xFD
_TEXT = 0x204
_NUMBER = 0x203
_SHORT_NUMBER = 0x27E
_SHORT_NUMBERS = 0xBD
_FORMULA = 0x06
_FORMULA_TEXT = 0x207
_TRUTH_OR_ERROR = 0x205
# Display text for boolean and error codes.
_BOOLEAN_LABELS = {0: "FALSE", 1: "TRUE"}
_ERROR_LABELS = {
    0: "#NULL!",
    7: "#DIV/0!",
    15: "#VALUE!",
    23: "#REF!",
    29: "#NAME?",
    36: "#NUM!",
}


class Sheet(NamedTuple):
    """The first sheet's raw cells and the workbook-level lookup tables they reference."""

    # Maps (row, column) to (style, value). A value is text, a float, or an index into ``shared``.
    cells: dict[tuple[int, int], tuple[int, str | float | int]]
    shared: list[str]
    # The format ID of each style, and the format codes of custom formats.
    styles: list[int]
    formats: dict[int, str]
    from_1904: bool


def read_sheet(content: bytes) -> Sheet:
    """Parse the first sheet. Raises if the workbook is corrupt or has a dangling reference."""
    stream = _read_workbook_stream(content)
    records = defaultdict(list)
    for record_type, fragments in _iter_records(stream, 0):
        records[record_type].append(fragments)
    if records[_PASSWORD] or not records[_BOF][0][0].startswith(b"\x00\x06"):
        raise ValueError("the workbook is encrypted, or older than Excel 97")
    formats = {
        unpack_from("<H", d)[0]: next(_iter_strings([d[2:]]))
        for d, *_ in records[_FORMAT]
    }
    styles = [unpack_from("<H", data, 2)[0] for data, *_ in records[_STYLE]]
    shared_strings = [
        s
        for first, *rest in records[_SHARED_STRINGS]
        for s in _iter_strings([first[8:], *rest])
    ]
    sheet_offsets = [
        unpack_from("<I", data)[0] for data, *_ in records[_SHEET] if data[5] == 0
    ]
    cells = {
        cell[:2]: cell[2:]
        for cell in _iter_cells(_iter_records(stream, sheet_offsets[0]))
    }
    for style, value in cells.values():
        is_missing_string = isinstance(value, int) and value >= len(shared_strings)
        if is_missing_string or (isinstance(value, float) and style >= len(styles)):
            raise ValueError(
                "a cell refers to a string or style that the workbook lacks"
            )
    return Sheet(
        cells,
        shared_strings,
        styles,
        formats,
        any(data[0] for data, *_ in records[_DATE_1904]),
    )


def read_xls_rows(content: bytes) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(row_idx, cells)`` like ``Workbook.rows``."""
    sheet = read_sheet(content)
    rows = defaultdict(dict)
    is_date = [is_date_format(format_id, sheet.formats) for format_id in sheet.styles]
    for (row, column), (style, value) in sheet.cells.items():
        if isinstance(value, float):
            number_text = format_cell_number(value)
            value = (
                format_serial_date(number_text, sheet.from_1904)
                if is_date[style]
                else number_text
            )
        rows[row][column] = sheet.shared[value] if isinstance(value, int) else value
    for row, cells in sorted(rows.items()):
        yield row, [cells.get(column, "") for column in range(max(cells) + 1)]


def format_cell_number(number: float) -> str:
    """Format a number as its shortest round-trip decimal string, without scientific notation."""
    return f"{Decimal(repr(number)):f}".removesuffix(".0")


def _iter_cells(records: Iterator[tuple[int, list[bytes]]]) -> Iterator[tuple]:
    """Yield ``(row, column, style, value)``."""
    formula_header = None
    for record_type, (data, *rest) in records:
        cell_header = unpack_from("<3H", data.ljust(6))
        if record_type == _SHARED_TEXT:
            yield *cell_header, unpack_from("<I", data, 6)[0]
        elif record_type == _TEXT:
            yield *cell_header, next(_iter_strings([data[6:], *rest]))
        elif record_type == _FORMULA and data[12:14] == b"\xff\xff":
            formula_header = cell_header
            if data[6] in (1, 2):
                yield *cell_header, (
                    _BOOLEAN_LABELS if data[6] == 1 else _ERROR_LABELS
                ).get(data[8], "#N/A")
        elif record_type == _TRUTH_OR_ERROR:
            yield *cell_header, (_ERROR_LABELS if data[7] else _BOOLEAN_LABELS).get(
                data[6], "#N/A"
            )
        elif record_type == _FORMULA_TEXT:
            yield *formula_header, next(_iter_strings([data, *rest]))
        elif record_type in (_NUMBER, _FORMULA):
            yield *cell_header, unpack_from("<d", data, 6)[0]
        elif record_type in (_SHORT_NUMBER, _SHORT_NUMBERS):
            rk_values = iter_unpack(
                "<Hi", data[4:] if record_type == _SHORT_NUMBER else data[4:-2]
            )
            for column, (style, bits) in enumerate(rk_values, cell_header[1]):
                value = (
                    bits >> 2
                    if bits & 2
                    else unpack("<d", pack("<ii", 0, bits & ~3))[0]
                )
                yield cell_header[0], column, style, value / (100 if bits & 1 else 1)


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield a substream's records as ``(type, fragments)``; long records span several fragments."""
    record = None
    while True:
        record_type, size = unpack_from("<HH", stream, offset)
        offset += 4 + size
        data = stream[offset - size : offset]
        if record_type == _CONTINUE:
            record[1].append(data)
            continue
        if record:
            yield record
        if record_type == _EOF or (record_type == _BOF and record):
            return
        record = record_type, [data]


def _iter_strings(fragments: list[bytes]) -> Iterator[str]:
    """Yield consecutive strings. A string spanning fragments restates its character width in each."""
    remaining = iter(fragments)
    buffer = io.BytesIO(next(remaining))
    while header := buffer.read(3) or (buffer := io.BytesIO(next(remaining, b""))).read(
        3
    ):
        length, flags = unpack("<HB", header)
        skip_bytes = 4 * unpack("<H", buffer.read(2))[0] if flags & 8 else 0
        skip_bytes += unpack("<I", buffer.read(4))[0] if flags & 4 else 0
        text = b""
        while True:
            chars_left = length - len(text) // 2
            chunk = buffer.read(chars_left * 2 if flags & 1 else chars_left)
            text += chunk if flags & 1 else chunk.decode("latin-1").encode("utf-16-le")
            if len(text) == length * 2:
                break
            buffer = io.BytesIO(next(remaining))
            flags = buffer.read(1)[0]
        while skip_bytes := skip_bytes - len(buffer.read(skip_bytes)):
            buffer = io.BytesIO(next(remaining))
        yield text.decode("utf-16-le", "replace")


def _read_workbook_stream(content: bytes) -> bytes:
    """Extract the ``Workbook`` stream from its compound file container."""
    if not content.startswith(_COMPOUND_FILE_SIGNATURE) or len(content) <= 512:
        raise ValueError("not a binary workbook, or cut off after its header")
    sector_size = 1 << unpack_from("<H", content, 30)[0]
    body = content[sector_size:]
    directory_start, mini_fat_start, difat_sector, n_difat_sectors = unpack_from(
        "<i8xi4xii", content, 48
    )
    fat_sectors = _unpack_int32s(content[76:512])
    for _ in range(min(n_difat_sectors, len(body) // sector_size)):
        *difat_entries, difat_sector = _unpack_int32s(
            _read_sectors(body, sector_size, [difat_sector])
        )
        fat_sectors += difat_entries
    fat = _unpack_int32s(
        _read_sectors(body, sector_size, [s for s in fat_sectors if s >= 0])
    )
    directory = _read_sectors(body, sector_size, _chain(fat, directory_start))
    root, *entries = iter_unpack("<64s52xiI4x", directory)
    names = [
        name.decode("utf-16-le", "replace").split("\0")[0].lower()
        for name, _, _ in entries
    ]
    _, start, length = entries[names.index("workbook")]
    if length < _SMALL_STREAM_BYTES:
        mini_fat = _unpack_int32s(
            _read_sectors(body, sector_size, _chain(fat, mini_fat_start))
        )
        body = _read_sectors(body, sector_size, _chain(fat, root[1]))
        sector_size, fat = _SMALL_SECTOR_BYTES, mini_fat
    stream = _read_sectors(body, sector_size, _chain(fat, start))
    if len(stream) < length:
        raise ValueError("the workbook is cut off")
    return stream[:length]


def _chain(fat: list[int], sector: int) -> list[int]:
    chain = []
    while sector >= 0:
        if len(chain) > len(fat):
            raise ValueError("the workbook's sectors form a loop")
        chain.append(sector)
        sector = fat[sector]
    return chain


def _read_sectors(body: bytes, sector_size: int, sectors: list[int]) -> bytes:
    return b"".join(
        body[sector * sector_size : (sector + 1) * sector_size] for sector in sectors
    )


def _unpack_int32s(data: bytes) -> list[int]:
    return [value for (value,) in iter_unpack("<i", data)]
