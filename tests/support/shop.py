"""Minimal synthetic dataset for tests that land a few handcrafted files."""

from __future__ import annotations

from pathlib import Path

from tests.support.awkward import LONG_COLUMN_MAP, VENDOR_RULE_ROWS
from tests.support.builders import add_rows, csv_bytes, make_vendor_rule, stored
from tillfeed import schemas

INPUT_TABLES = [
    table for table in vars(schemas).values() if isinstance(table, schemas.Table)
]
LONG_ROWS = [
    ["Day", "Shop", "Town", "ZIP", "Code", "Takings"],
    ["1/6/2026", "7", "Oakby", "99999", "111", "5"],
    ["1/6/2026", "7", "OAKBY", "99999", "111", "7"],
]
PANEL_ROWS = [
    ["Market", "Date", "UPC", "Value"],
    *[["North Metro", "202601", "777", "9"]] * 2,
]


def make_wide_csv(*weeks: str, units: str = "4") -> bytes:
    row = ["1 - Oakby", "Mint", "111", *[units] * len(weeks)]
    return csv_bytes([["Store", "Item", "UPC", *weeks], row, row])


def create_base_tables(data_dir: Path) -> Path:
    """Create input tables with vendor settings, one product and one city, but no landed files."""
    rows_by_table = {
        schemas.FEED_RULES: [
            *VENDOR_RULE_ROWS,
            make_vendor_rule("fixed", 9, "long", LONG_COLUMN_MAP, header_row=1),
        ],
        schemas.DIM_PRODUCT: [(1, "111")],
        schemas.DIM_CITY: [(1, "OAKBY", "01234")],
    }
    for table in INPUT_TABLES:
        add_rows(data_dir, table, rows_by_table.get(table, ()))
    return data_dir


def land(data_dir: Path, first_id: int, contents: dict[str, bytes]) -> None:
    numbered_files = enumerate(contents.items(), first_id)
    objects = [
        stored(object_id, f"pos-files/{name}", content)
        for object_id, (name, content) in numbered_files
    ]
    add_rows(data_dir, schemas.STORED_OBJECTS, objects)
