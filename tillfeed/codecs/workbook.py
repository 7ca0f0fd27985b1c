"""Read cell values from the first sheet of an ``.xlsx`` workbook."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

_RELATIONSHIPS_PATH = "xl/_rels/workbook.xml.rels"
_DEFAULT_SHEET_PATH = "xl/worksheets/sheet1.xml"
BUILT_IN_DATE_FORMATS = range(14, 23)
EXCEL_EPOCH_1900 = datetime(1899, 12, 30)
# Workbooks created on older Macs set the date1904 flag and use this epoch instead.
EXCEL_EPOCH_1904 = datetime(1904, 1, 1)


def is_date_format(format_id: int, custom_formats: dict[int, str]) -> bool:
    return (
        format_id in BUILT_IN_DATE_FORMATS
        or "yy" in custom_formats.get(format_id, "").lower()
    )


def format_serial_date(serial: str, use_1904_epoch: bool) -> str:
    """Format an Excel serial date as ``yyyy-MM-dd HH:mm:ss``; return invalid values unchanged."""
    epoch = EXCEL_EPOCH_1904 if use_1904_epoch else EXCEL_EPOCH_1900
    try:
        return (epoch + timedelta(seconds=round(float(serial) * 86_400))).isoformat(" ")
    except (OverflowError, ValueError):
        return serial


class Workbook:
    """An ``.xlsx`` reader that keeps numbers as text, so long barcodes do not lose precision."""

    def __init__(self, content: bytes):
        self._parts = zipfile.ZipFile(io.BytesIO(content))
        self._names = set(self._parts.namelist())
        # Some exporters omit the relationships part, which maps sheets to their paths.
        self.repaired = _RELATIONSHIPS_PATH not in self._names

    def rows(self) -> Iterator[tuple[int, list[str]]]:
        """Yield ``(row_idx, cells)`` indexed by sheet position, filling missing cells with ''."""
        shared_strings = [
            _read_string_item(item)
            for item in self._optional("xl/sharedStrings.xml", "si")
        ]
        date_styles = self._date_styles()
        properties = self._optional("xl/workbook.xml", "workbookPr")
        use_1904_epoch = any(
            prop.get("date1904") in ("1", "true") for prop in properties
        )
        row_number = 0
        for row in self._elements(self._first_sheet(), "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, col_idx = {}, -1
            for cell in row.findall("c"):
                col_idx = _column_index(cell.get("r")) if cell.get("r") else col_idx + 1
                cells[col_idx] = _read_cell_text(
                    cell, shared_strings, date_styles, use_1904_epoch
                )
            yield row_number - 1, [
                cells.get(i, "") for i in range(max(cells, default=-1) + 1)
            ]

    def _first_sheet(self) -> str:
        if self.repaired:
            return _DEFAULT_SHEET_PATH
        sheets = [
            dict(sheet.attrib) for sheet in self._elements("xl/workbook.xml", "sheet")
        ]
        (rel_id,) = (value for key, value in sheets[0].items() if key.endswith("}id"))
        relationships = self._elements(_RELATIONSHIPS_PATH, "Relationship")
        targets = {rel.get("Id"): rel.get("Target") for rel in relationships}
        return posixpath.normpath(posixpath.join("/xl", targets[rel_id])).lstrip("/")

    def _date_styles(self) -> set[str]:
        for styles in self._optional("xl/styles.xml", "styleSheet"):
            formats = styles.findall("numFmts/numFmt")
            custom_formats = {
                int(f.get("numFmtId")): f.get("formatCode", "") for f in formats
            }
            format_ids = (
                int(style.get("numFmtId", 0)) for style in styles.findall("cellXfs/xf")
            )
            return {
                str(i)
                for i, format_id in enumerate(format_ids)
                if is_date_format(format_id, custom_formats)
            }
        return set()

    def _optional(self, part: str, tag: str) -> Iterator[Element]:
        return self._elements(part, tag) if part in self._names else iter(())

    def _elements(self, part: str, tag: str) -> Iterator[Element]:
        """Stream a part's ``tag`` elements with namespaces stripped, clearing each after use."""
        with self._parts.open(part) as xml:
            for _, element in ElementTree.iterparse(xml):
                element.tag = element.tag.rpartition("}")[2]
                if element.tag == tag:
                    yield element
                    element.clear()


def _read_cell_text(
    cell: Element,
    shared_strings: list[str],
    date_styles: set[str],
    use_1904_epoch: bool,
) -> str:
    cell_type = cell.get("t", "n")
    value = cell.findtext("v", "")
    if cell_type == "inlineStr":
        return "".join(_read_string_item(item) for item in cell.findall("is"))
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "n" and cell.get("s", "0") in date_styles:
        return format_serial_date(value, use_1904_epoch)
    return value


def _read_string_item(item: Element) -> str:
    """Return a string item's plain text or its concatenated rich text runs."""
    return item.findtext("t", "") + "".join(
        run.findtext("t", "") for run in item.findall("r")
    )


def _column_index(address: str) -> int:
    letters = address.rstrip("0123456789").upper()
    if not (letters.isascii() and letters.isalpha() and len(letters) <= 3):
        raise ValueError(f"bad cell address {address!r}")
    col_number = 0
    for letter in letters:
        col_number = col_number * 26 + ord(letter) - ord("A") + 1
    return col_number - 1
