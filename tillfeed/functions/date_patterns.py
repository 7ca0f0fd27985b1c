"""Compile datetime patterns such as ``dd.MM.yyyy`` to regexes and parse to ``timestamp_ntz``.

Spark's built-in parser accepts signed years and year 0, and shifts times that fall in a DST gap
of the session time zone. This parser requires a four-digit year, or a two-digit year read as
20xx, and never shifts times.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR = "(?!0000)[0-9]{4}"

_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_DAY_NAMES = "monday tuesday wednesday thursday friday saturday sunday".split()
MONTHS, _DAYS = (
    ",".join(name[:3] for name in names) for names in (_MONTH_NAMES, _DAY_NAMES)
)

# Maps each pattern token to its field name and the regex that matches its value.
_PATTERN_FIELDS = {
    **dict.fromkeys(("y", "yyy", "yyyy"), ("year", YEAR)),
    "yy": ("short_year", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "MM": ("month", "[0-9]{2}"),
    "MMM": ("month_name", MONTHS.replace(",", "|")),
    "MMMM": ("month_name", "|".join(_MONTH_NAMES)),
    "d": ("day", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    **dict.fromkeys(("E", "EE", "EEE"), ("weekday", _DAYS.replace(",", "|"))),
    "EEEE": ("weekday", "|".join(_DAY_NAMES)),
    "H": ("hour", "[0-9]{1,2}"),
    "HH": ("hour", "[0-9]{2}"),
    "h": ("clock_hour", "1[0-2]|0?[1-9]"),
    "hh": ("clock_hour", "1[0-2]|0[1-9]"),
    "a": ("half", "am|pm"),
    "m": ("minute", "[0-5]?[0-9]"),
    "mm": ("minute", "[0-5][0-9]"),
    "s": ("second", "[0-5]?[0-9]"),
    "ss": ("second", "[0-5][0-9]"),
    **{"S" * digits: ("fraction", f"[0-9]{{1,{digits}}}") for digits in range(1, 10)},
    **dict.fromkeys(
        ("X", "XX", "XXX", "Z"), ("offset", "z|[+-][0-9]{2}(?::?[0-9]{2})?")
    ),
}
_OPTIONAL_SECTION_REGEX = {"[": "(?:", "]": ")?"}
_TOKEN_REGEX = re.compile(
    r"'(?P<quoted>(?:[^']|'')*)'|(?P<letter>[A-Za-z])(?P=letter)*|.", re.DOTALL
)


def parse_by_pattern(text: Column, pattern: str) -> Column:
    """Parse text as ``timestamp_ntz``; return null unless it matches the pattern and is valid.

    Month and weekday names are English and case-insensitive. A weekday must match the date. A UTC
    offset is accepted if the pattern has one, but ignored, because sales are dated in local time.
    """
    regex, fields = compile_pattern(pattern)

    def extract_text(field: str) -> Column:
        return F.regexp_extract(text, regex, fields.index(field) + 1)

    def extract_int(field: str) -> Column:
        return extract_text(field).try_cast("int")

    def find_ordinal(names: str, field: str) -> Column:
        return F.nullif(
            F.find_in_set(F.lower(extract_text(field).substr(1, 3)), F.lit(names)),
            F.lit(0),
        )

    field_parsers = {
        "short_year": lambda field: 2000 + extract_int(field),
        "month_name": lambda field: find_ordinal(MONTHS, field),
        "clock_hour": lambda field: extract_int(field) % 12
        + 12 * (parse_field("half", default=1) - 1),
        "half": lambda field: find_ordinal("am,pm", field),
        "fraction": lambda field: F.rpad(extract_text(field), 6, "0").cast(
            "decimal(6,0)"
        )
        / 10**6,
    }

    def parse_field(*names: str, default: int | None) -> Column:
        candidates = (
            field_parsers.get(name, extract_int)(name)
            for name in names
            if name in fields
        )
        return F.coalesce(*candidates, F.lit(default))

    timestamp = F.try_make_timestamp_ntz(
        parse_field("year", "short_year", default=None),
        parse_field("month", "month_name", default=1),
        parse_field("day", default=1),
        parse_field("hour", "clock_hour", default=0),
        parse_field("minute", default=0),
        parse_field("second", default=0) + parse_field("fraction", default=0),
    )
    if "weekday" in fields:
        is_weekday_mismatch = F.weekday(timestamp) + 1 != find_ordinal(_DAYS, "weekday")
        timestamp = F.when(is_weekday_mismatch, None).otherwise(timestamp)
    return F.when(text.rlike(regex), timestamp)


def compile_pattern(pattern: str) -> tuple[str, list[str]]:
    """Return the regex for a datetime pattern and the field name of each capture group.

    Text in single quotes is literal, and a section in square brackets is optional.
    """
    regex, fields = "", []
    for token in _TOKEN_REGEX.finditer(pattern):
        if token["quoted"] is not None:
            regex += re.escape(token["quoted"].replace("''", "'") or "'")
        elif not token["letter"]:
            regex += _OPTIONAL_SECTION_REGEX.get(token[0]) or re.escape(token[0])
        elif token[0] in _PATTERN_FIELDS and _PATTERN_FIELDS[token[0]][0] not in fields:
            field, field_regex = _PATTERN_FIELDS[token[0]]
            regex += f"({field_regex})"
            fields.append(field)
        else:
            raise ValueError(
                f"date pattern {pattern!r}: {token[0]} is repeated or not supported"
            )
    if not {"year", "short_year"} & set(fields):
        raise ValueError(f"date pattern {pattern!r} has no year")
    try:
        re.compile(regex)
    except re.error:
        raise ValueError(f"date pattern {pattern!r} has unpaired brackets") from None
    return rf"(?i)\A{regex}\z", fields
