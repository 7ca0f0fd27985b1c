"""Parse a CSV file whose records may have varying numbers of fields."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

UNCLOSED_QUOTE_MESSAGE = "unclosed quote in record %d"

# Valid UTF-8 never decodes to lone surrogates, so they are safe to use as sentinels.
_EOF_SENTINEL = "\ud800"
_CR_PLACEHOLDER = "\ud801"
_LONE_CR_PATTERN = re.compile("\r(?!\n)")


def read_csv_rows(
    content: bytes, first_row: int = 0
) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(row_idx, fields)``, skipping empty lines. Records end in LF or CRLF.

    Raises ``ValueError`` on invalid UTF-8 or an unclosed quote.
    """
    csv.field_size_limit(2**31 - 1)
    has_lone_cr = content.count(b"\r") != content.count(b"\r\n")
    records = filter(None, csv.reader(_iter_lines(content, has_lone_cr)))
    for row_idx, fields in enumerate(records, first_row):
        if fields == [_EOF_SENTINEL, ""]:
            return
        if fields[-1].endswith(f"{_EOF_SENTINEL},"):
            raise ValueError(UNCLOSED_QUOTE_MESSAGE % row_idx)
        yield row_idx, (
            [f.replace(_CR_PLACEHOLDER, "\r") for f in fields]
            if has_lone_cr
            else fields
        )


def _iter_lines(content: bytes, has_lone_cr: bool) -> Iterator[str]:
    """The file's lines, then an end marker that an unclosed quote would swallow."""
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="\n")
    yield from (
        (_LONE_CR_PATTERN.sub(_CR_PLACEHOLDER, line) for line in lines)
        if has_lone_cr
        else lines
    )
    yield f"{_EOF_SENTINEL},"
