"""Parse feed dates and compute week-ending dates, independently of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillfeed.functions.date_patterns import MONTHS, YEAR, parse_by_pattern

EPOCH = "1970-01-01"

_ISO_DATE_REGEX = YEAR + "-[0-9]{2}-[0-9]{2}"
_TIME_REGEX = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_YEAR_WEEK_REGEX = rf"\A{YEAR}(?:0[1-9]|[1-4][0-9]|5[0-3])\z"
_MONTH_NAME_FIRST_REGEX = rf"\A[A-Za-z]{{3}} ([0-9]{{1,2}}), {YEAR}\z"

# Maps the regex for each numeric date format to a replacement that puts it in ISO order.
ISO_DATE_REWRITES = {
    rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({YEAR})\z": "$3-$1-$2",
    r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z": "20$3-$1-$2",
    rf"\A({YEAR})([0-9]{{2}})([0-9]{{2}})\z": "$1-$2-$3",
}


def parse_year_week(text: Column) -> Column:
    """Parse ``YYYYWW`` as the Saturday before that week; week 1 starts on the year's first Monday."""
    year_start = F.make_date(text.substr(1, 4).cast("int"), F.lit(1), F.lit(1))
    first_monday = F.next_day(F.date_sub(year_start, 1), "MON")
    return F.date_add(first_monday, (text.substr(5, 2).cast("int") - 1) * 7 - 2)


def parse_feed_date(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a stripped date string as a timestamp, or null if it is empty, invalid or unsupported.

    Accepts ISO dates with an optional time, ``YYYYWW``, ``M/d/yyyy``, ``M/d/yy``, ``yyyyMMdd``
    and ``MMM d, yyyy``. The format is detected by regex to avoid unnecessary parse attempts.
    Unparsed values fall back to the datetime patterns in ``other_formats``, in order.
    """
    iso_text = F.when(text.rlike(rf"\A{_ISO_DATE_REGEX}(?:[ T]{_TIME_REGEX})?\z"), text)
    iso_text = iso_text.when(
        text.rlike(_YEAR_WEEK_REGEX), parse_year_week(text).cast("string")
    )
    for pattern, replacement in ISO_DATE_REWRITES.items():
        iso_text = iso_text.when(
            text.rlike(pattern), F.regexp_replace(text, pattern, replacement)
        )
    month = F.find_in_set(F.lower(text.substr(1, 3)), F.lit(MONTHS)).cast("string")
    day = F.regexp_extract(text, _MONTH_NAME_FIRST_REGEX, 1)
    iso_text = iso_text.when(
        text.rlike(_MONTH_NAME_FIRST_REGEX),
        F.concat_ws("-", text.substr(-4, 4), month, day),
    )
    fallbacks = (parse_by_pattern(text, pattern) for pattern in other_formats)
    return F.coalesce(iso_text.try_cast("timestamp_ntz"), *fallbacks)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional `` HH:mm:ss``; return null for anything else."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE_REGEX}(?: {_TIME_REGEX})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``; return null for anything else."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_REGEX}\z"), text.try_cast("date"))


def nearest_saturday(moment: Column) -> Column:
    """Return the week-ending Saturday: Sunday to Tuesday round down, Wednesday to Friday up."""
    return F.next_day(F.date_sub(moment.cast("date"), 4), "SAT")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to the UTC ``timestamp_ntz`` that all tables store."""
    since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")
    return F.lit(EPOCH).cast("timestamp_ntz") + since_epoch


def format_iso_timestamp(moment: Column) -> Column:
    return F.translate(moment.cast("string"), " ", "T")


def time_label(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH-mm-ss``, which is safe in directory names."""
    return F.translate(F.substring_index(moment.cast("string"), ".", 1), " :", "T-")
