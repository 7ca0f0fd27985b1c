"""Builders for small test inputs. All addresses, names and figures used with them are synthetic."""

from __future__ import annotations

import csv
import io
import json
import uuid
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from email.message import EmailMessage
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillfeed.schemas import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}
_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIP_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

Rows = Iterable[Mapping | Sequence]


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or sequences in column order. Omitted columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: Table, rows: Rows = ()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def add_rows(data_dir: Path | str, table: Table, rows: Rows = ()) -> None:
    """Append one Parquet file to an input table to simulate newly arrived data."""
    table_dir = Path(data_dir, table.folder)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_rows(data_dir: Path | str, table: Table) -> list[dict]:
    return pq.read_table(
        Path(data_dir, table.folder), columns=table.columns
    ).to_pylist()


def make_vendor_rule(
    vendor: str, ordinal: int, layout: str | None, columns: dict | None, **rules
) -> tuple:
    return vendor, ordinal, layout, json.dumps(rules), columns and json.dumps(columns)


def stored(
    object_id: int, key: str, content: bytes, modified_at: datetime | None = None
) -> tuple:
    return object_id, key, modified_at or datetime(2026, 1, 12, 8, 30), content


def csv_bytes(rows: Iterable[Sequence[str]], line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode()


def zip_bytes(members: Iterable[tuple[str, bytes | str]]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore", UserWarning)
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def workbook_from_xml(
    rows_xml: str, with_links: bool = True, **extra_parts: tuple[str, str]
) -> bytes:
    """Build an XLSX workbook from ``<row>`` elements.

    With ``with_links``, the relationships part points to a sheet with a non-default file name.
    """
    sheet_file = "first.xml" if with_links else "sheet1.xml"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIP_NAMESPACE}">'
        '<sheets><sheet name="Data" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
        f"xl/worksheets/{sheet_file}": f'<worksheet xmlns="{_SHEET_NAMESPACE}">'
        f"<sheetData>{rows_xml}</sheetData></worksheet>",
    }
    if with_links:
        parts["xl/_rels/workbook.xml.rels"] = (
            '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Target="worksheets/{sheet_file}"/></Relationships>'
        )
    for name, (tag, body) in extra_parts.items():
        parts[f"xl/{name}.xml"] = f'<{tag} xmlns="{_SHEET_NAMESPACE}">{body}</{tag}>'
    return zip_bytes(parts.items())


def workbook_bytes(rows: Iterable[Sequence[str]], with_links: bool = True) -> bytes:
    def build_row_xml(row_number: int, cells: Sequence[str]) -> str:
        cell_elements = (
            f'<c r="{chr(65 + i)}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for i, text in enumerate(cells)
            if text
        )
        return f'<row r="{row_number}">{"".join(cell_elements)}</row>'

    return workbook_from_xml(
        "".join(build_row_xml(n, r) for n, r in enumerate(rows, 1)), with_links
    )


def mail_bytes(
    sender: str | None,
    subject: str = "",
    body: str = "",
    attachments: Iterable[tuple[str, bytes]] = (),
    reply_to: str | None = None,
) -> bytes:
    message = EmailMessage()
    for name, value in {
        "From": sender,
        "Reply-To": reply_to,
        "Subject": subject,
    }.items():
        if value:
            message[name] = value
    message.set_content(body)
    for file_name, content in attachments:
        message.add_attachment(
            content, "application", "octet-stream", filename=file_name
        )
    return message.as_bytes()


def corrupt_parquet_pages(directory: Path) -> None:
    """Corrupt the data pages of a directory's Parquet files but keep the footers, so scans fail."""
    for path in directory.rglob("*.parquet"):
        content = path.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )
