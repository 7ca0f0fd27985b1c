"""Tests for inferring the best-fitting date format per file and parsing dates with it."""

from __future__ import annotations

from datetime import date, datetime

from tests.support.builders import csv_bytes, make_df
from tests.support.compare import to_sorted_tuples
from tests.support.shop import LONG_ROWS, land
from tillfeed.jobs import files
from tillfeed.operators.date_formats import infer_date_formats, normalize_dates
from tillfeed.schemas import FEED_LINES
from tillfeed.settings import Settings

OPTIONAL_TIME_PATTERN = "[ H:mm[:ss]]"
DAY_FIRST = f"d/M/yyyy{OPTIONAL_TIME_PATTERN}"
MONTH_FIRST = f"M/d/yyyy{OPTIONAL_TIME_PATTERN}"


def make_dated_feed_lines(spark, vendor_files):
    """Build feed lines from (vendor, date cells) pairs, one pair per file."""
    rows = [
        {"file_id": file_id, "line_no": line_no, "vendor": vendor, "trans_date": cell}
        for file_id, (vendor, cells) in enumerate(vendor_files)
        for line_no, cell in enumerate(cells)
    ]
    return make_df(spark, FEED_LINES, rows)


def test_formats_are_ranked_by_file_then_vendor_then_date_proximity_then_list_order(
    spark,
):
    # Values: format, ambiguity flag, and counts of dated, parsed, rejected and misparsed lines.
    expected = {
        ("a", ("3/4/2026", " 3/4/2026", "25/3/2026", "", None)): (
            DAY_FIRST,
            False,
            3,
            3,
            1,
            2,
        ),
        ("a", ("3/4/2026",)): (DAY_FIRST, True, 1, 1, 0, 1),
        ("b", ("3/4/2026", "5/4/2026")): (DAY_FIRST, True, 2, 2, 0, 2),
        ("c", ("3/4/2026", "3/4/2026")): (MONTH_FIRST, True, 2, 2, 0, 0),
        ("c", ("4/4/2026",)): (MONTH_FIRST, False, 1, 1, 0, 0),
        ("d", ("5-January-2025", "5-May-2025")): (
            f"d-MMMM-yyyy{OPTIONAL_TIME_PATTERN}",
            False,
            2,
            2,
            2,
            0,
        ),
        ("d", ("31.12.2025 10:00", "1.1.2026", "0.2.2026")): (
            f"d.M.yyyy{OPTIONAL_TIME_PATTERN}",
            False,
            3,
            2,
            2,
            0,
        ),
        ("d", ("2026_03_04",)): ("yyyy_MM_dd", False, 1, 1, 0, 0),
        ("d", ("202601", "1.1.0000", "+12025/1/1", "9" * 100_000)): (
            None,
            False,
            4,
            0,
            0,
            0,
        ),
    }
    lines = make_dated_feed_lines(spark, [*expected, ("e", (" ", None))])
    actual = infer_date_formats(
        lines, Settings((), date_formats=("yyyy_MM_dd",))
    ).collect()
    assert [row[2:8] for row in sorted(actual)] == list(expected.values())
    assert sorted(actual)[6][8:] == (datetime(2025, 12, 31, 10), datetime(2026, 1, 1))


def test_normalizes_only_rejected_and_misparsed_dates(spark):
    day_first = [
        "3/4/2026 1:05 pm",
        "25/3/2026 12:00 AM",
        "30/2/2026 1:05 pm",
        "202601",
        "",
        None,
    ]
    month_first = ["3/4/2026", "3/25/2026", "3/25/2026"]
    lines = make_dated_feed_lines(spark, [("a", day_first), ("a", month_first)])
    normalized = normalize_dates(lines, Settings(()))
    assert normalized.dtypes == lines.dtypes
    assert [
        row[2]
        for row in to_sorted_tuples(normalized, "file_id", "line_no", "trans_date")
    ] == [
        "2026-04-03 13:05:00",
        "2026-03-25 00:00:00",
        *day_first[2:],
        *month_first,
    ]


def test_files_with_unconfigured_date_formats_load_on_first_attempt(
    spark, shop, tmp_path
):
    def make_sales_csv(*days: str) -> bytes:
        """Build a CSV with two sales per day, as the header is detected above the first repeated date."""
        return csv_bytes(
            [LONG_ROWS[0], *([day, *LONG_ROWS[1][1:]] for day in days * 2)]
        )

    input_files = {
        "alpha/day_first.csv": make_sales_csv("31/3/2026", "2/4/2026"),
        "alpha/named.csv": make_sales_csv("5-January-2025"),
        "alpha/impossible.csv": make_sales_csv("28.2.2026", "30.2.2026"),
    }
    land(shop, 1, input_files)
    result = files.transform_long_feed(spark, shop, tmp_path / "lake", infer_dates=True)
    expected = [
        (datetime(2025, 1, 5), date(2025, 1, 4)),
        (datetime(2026, 3, 31), date(2026, 4, 4)),
        (datetime(2026, 4, 2), date(2026, 4, 4)),
    ]
    assert to_sorted_tuples(result, "trans_date", "week_ending") == sorted(expected * 2)
