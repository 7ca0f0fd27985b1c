from __future__ import annotations

import random
from struct import pack

import pytest

from tests.support import legacy_workbook as xls
from tillfeed.codecs.legacy_workbook import read_xls_rows
from tillfeed.sources.legacy_cells import read_legacy_cells

DATE_1904_RECORD = xls.record(0x22, b"\x01\x00")


def make_shared_strings_record(*strings: str) -> bytes:
    counts = pack("<II", len(strings), len(strings))
    return xls.record(0xFC, counts + b"".join(map(xls.wide_text, strings)))


def shared(row: int, string_idx: int) -> bytes:
    return xls.record(0xFD, pack("<3HI", row, 0, xls.BUILT_IN_DATE, string_idx))


def number(row: int, style: int, value: float) -> bytes:
    return xls.record(0x203, pack("<3Hd", row, 0, style, value))


def read(spark, *contents: bytes | None) -> list:
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id long, content binary"
    )
    return sorted(read_legacy_cells(files_df).collect())


def test_string_and_style_references_resolve_per_file_and_lookup_table(spark):
    cells = shared(0, 1) + number(1, xls.BUILT_IN_DATE, 1) + number(2, xls.PLAIN, 1)
    cells += number(3, xls.CUSTOM_DATE, 1.5) + number(4, xls.PLAIN, 9) + shared(4, 0)
    workbook_globals = (
        make_shared_strings_record("NA", "45297"),
        make_shared_strings_record("mint", "berry") + DATE_1904_RECORD,
    )
    rows = read(
        spark, *(xls.build_xls_workbook(cells, book) for book in workbook_globals)
    )
    assert [(row.file_id, row.row_idx, row.cell) for row in rows] == [
        (0, 0, "45297"),
        (0, 1, "1899-12-31 00:00:00"),
        (0, 2, "1"),
        (0, 3, "1899-12-31 12:00:00"),
        (1, 0, "berry"),
        (1, 1, "1904-01-02 00:00:00"),
        (1, 2, "1"),
        (1, 3, "1904-01-02 12:00:00"),
        (1, 4, "mint"),
    ]


@pytest.mark.parametrize("book", [b"", DATE_1904_RECORD], ids=["1900", "1904"])
def test_dates_match_row_reader_including_boundary_values(spark, book):
    rng = random.Random(0)
    serials = [rng.uniform(-800_000, 3_100_000) for _ in range(300)]
    serials += [
        bound + offset
        for bound in (-693_593, 2_958_466)
        for offset in (-1e-5, -1e-6, 0)
    ]
    serials += [0.5 / 86_400, 1.5 / 86_400, -0.25, 1e308, float("inf"), -115_859.0]
    cells = b"".join(
        number(row, xls.BUILT_IN_DATE, serial) for row, serial in enumerate(serials)
    )
    content = xls.build_xls_workbook(cells, book)
    assert [(row.row_idx, [row.cell]) for row in read(spark, content)] == list(
        read_xls_rows(content)
    )


def test_corrupt_file_returns_one_error_row_and_empty_sheet_returns_no_rows(spark):
    # Synthetic cells that reference a shared string and a style missing from the workbook.
    invalid_cells = (shared(1, 1), number(1, 7, 1))
    corrupt_workbooks = [
        xls.build_xls_workbook(shared(0, 0) + cell, make_shared_strings_record("a"))
        for cell in invalid_cells
    ]
    rows = read(spark, *corrupt_workbooks, b"", None, xls.build_xls_workbook(b""))
    assert [row[:4] for row in rows] == [(n, None, None, None) for n in range(4)]
    assert all(row.error for row in rows) and read(spark) == []
