"""Unit tests for column expressions, using hand-written test cases."""

from __future__ import annotations

import sys
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.one_by_one import nearest_saturday
from tillfeed.functions import (
    attributes,
    barcodes,
    dates,
    measures,
    notices,
    paths,
    text,
)


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        results = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def read_date(cell, other_formats=()):
    return dates.parse_feed_date(text.stripped(cell), other_formats)


def read_measure(cell):
    return measures.coerce_measure(text.stripped(cell))


def test_stripping_removes_only_unicode_whitespace(check):
    whitespace = {c for c in map(chr, range(sys.maxunicode)) if c.isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    assert set(text.WHITE_SPACE) == whitespace
    check(
        text.non_blank,
        {"\t a b\xa0\n": "a b", text.WHITE_SPACE: None, None: None, "à": "à"},
    )
    check(text.trimmed_key, {" é\t ": "É\t"})


def test_store_label_splits_on_first_hyphen(check):
    cases = {
        "12 - Winston-Salem": ["12", "Winston-Salem"],
        " 12": ["12", ""],
        "-x": ["", "x"],
    }
    check(lambda label: F.array(*text.split_store_label(label)), cases)


def test_normalize_zip_keeps_first_five_digits(check):
    check(
        text.normalize_zip,
        {"75001-1234": "75001", "750011234": "75001", "2134": "2134"},
    )
    check(
        text.normalize_zip,
        {"2134.0": "21340", "none": "", " ": None, None: None, "٣4": "4"},
    )


def test_barcodes_normalize_to_integers_without_precision_loss(check):
    long_barcode = "9007199254740993123"
    check(
        barcodes.as_whole_number,
        {"0012.0": "12", f"0{long_barcode}.9": long_barcode, "000": "0", ".5": "0"},
    )
    check(
        barcodes.as_whole_number,
        {value: value for value in ("1.2.3", ".", "X01", "-1", "1e3")},
    )


def test_builds_match_key_for_each_tier(check):
    cases = {
        "00850000000024": [
            "00850000000024",
            "085000000002",
            "850000000024",
            "0085000000002",
            "850000000024",
        ],
        "7": ["7", "", "7", "", "7"],
    }
    check(lambda barcode: barcodes.tier_keys(barcode).match_key, cases)


def test_parses_supported_date_formats(check):
    date_strings = [
        "2024-01-06",
        "1/6/2024",
        "01/06/24 ",
        "20240106",
        "Jan 6, 2024",
        "JAN 06, 2024",
    ]
    check(read_date, dict.fromkeys(date_strings, datetime(2024, 1, 6)))
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    check(dates.parse_feed_date, {"2025-03-09T02:30:00": dst_gap_time})
    two_digit_years = {
        "12/31/99": datetime(2099, 12, 31),
        "2/29/24": datetime(2024, 2, 29),
    }
    check(dates.parse_feed_date, two_digit_years)


def test_invalid_or_unsupported_dates_parse_to_null(check):
    invalid_dates = [
        "2025-02-29",
        "13/1/2024",
        "20241301",
        "202400",
        "202454",
        "Foo 1, 2024",
    ]
    invalid_timestamps = [
        "2024-01-06 24:00:00",
        "2024-01-06 10:00",
        "2024-01-06 10:00:00Z",
        "0000-01-01",
    ]
    unsupported_formats = [
        "2024-1-6",
        "6.1.2024",
        "January 6, 2024",
        "2024",
        "Total",
        "",
        None,
    ]
    check(
        dates.parse_feed_date,
        dict.fromkeys(invalid_dates + invalid_timestamps + unsupported_formats),
    )


def test_custom_date_formats_are_used_as_fallback(check):
    expected_date = datetime(2024, 1, 6)
    cases = {
        " 06.01.2024": expected_date,
        "1/6/2024": expected_date,
        "31.02.2024": None,
    }
    check(lambda cell: read_date(cell, ["d/M/yyyy", "dd.MM.yyyy"]), cases)


def test_year_week_parses_to_saturday_before_week_start(check):
    labels = [
        f"{year}{week:02d}" for year in range(1995, 2031) for week in range(1, 54)
    ]
    mondays = {label: datetime.strptime(label + "1", "%Y%W%w") for label in labels}
    check(
        dates.parse_feed_date,
        {k: monday - timedelta(days=2) for k, monday in mondays.items()},
    )


def test_week_ending_is_nearest_saturday(check):
    days = [datetime(2023, 12, 20, 23, 59) + timedelta(days=n) for n in range(30)]
    check(
        dates.nearest_saturday,
        {day: nearest_saturday(day) for day in days},
        "timestamp_ntz",
    )


def test_timestamp_label_formatting_and_utc_conversion(check):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 250)
    check(dates.time_label, {timestamp: "2025-03-09T02-30-00"}, "timestamp_ntz")
    check(
        lambda t: dates.to_utc_ntz(t.cast("timestamp")),
        {"2025-03-09 03:30:00.00025+01:00": timestamp},
    )


def test_coerce_measure_parses_numbers_and_defaults_invalid_to_zero(check):
    check(read_measure, {" 7\t": 7.0, "1e3": 1e3, "-.5": -0.5, "+6.": 6.0, None: None})
    invalid_values = ["$5", "1,234", "1d", "NaN", "Infinity", "1e999", "0x10", ".", ""]
    check(measures.coerce_measure, dict.fromkeys(invalid_values, 0.0))


def test_derive_units_rounds_half_to_even(check):
    cases = {5.0: 2.0, 7.0: 4.0, -5.0: -2.0, 5.1: 3.0}
    check(lambda sales: measures.derive_units(sales, F.lit(2.0)), cases, "double")


def test_decimal_casts_round_from_shortest_string_representation(check):
    cases = {
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        1e16: None,
        float("inf"): None,
    }
    check(measures.as_quantity, cases, "double")
    check(
        measures.as_money,
        {2.00005: Decimal("2.0001"), 1e14: None, None: None},
        "double",
    )


def test_object_keys_are_url_decoded_once(check):
    cases = {"a+b%2B%C3%B1.csv": "a b+ñ.csv", "100%+of%2": "100% of%2", "%2541": "%41"}
    check(paths.decode_key, {**cases, "%zz": "%zz"})
    check(
        lambda p: paths.decode_key(paths.encode_key(p)),
        {"a b/5%+ñ.csv": "a b/5%+ñ.csv"},
    )


def test_extracts_vendor_batch_and_file_name_parts_from_path(check):
    cases = {
        "p/x.csv": ["unknown", None],
        "p/v/x.csv": ["v", None],
        "p/v/t/u/x": ["v", "t"],
    }
    check(
        lambda path: F.array(paths.path_vendor(path), paths.extract_batch_label(path)),
        cases,
    )
    cases = {"a.v1.CSV": ["a.v1", "csv"], "readme": ["readme", ""], ".csv": ["", "csv"]}
    check(lambda name: F.array(paths.base_name(name), paths.extension(name)), cases)


def test_product_attributes(check):
    strengths = {
        "6mg": "6 MILLIGRAM",
        " 12\xa0MG": "12 MILLIGRAM",
        "1.5mg": "1.5mg",
        " ": None,
    }
    check(attributes.normalize_strength, strengths)
    check(
        attributes.capitalize_flavour,
        {"COOL MINT": "Cool mint", " élan ": "Élan", "": None},
    )
    counts = {
        "mint 20ct 5pk": ["20 COUNT", "5 Pack"],
        "015 COUNT, 2 PCK 3 PACK": ["015 COUNT", "2 Pack"],
        "20 CTN 5 PACKS 4CT_ 3CTÉ": [None, "1 Pack"],
        None: [None, "1 Pack"],
    }
    check(
        lambda name: F.array(
            attributes.extract_pouch_count(name), attributes.extract_pack_count(name)
        ),
        counts,
    )


def test_extract_report_name_uses_first_matching_pattern(check):
    # Synthetic notification texts.
    cases = {
        "Your run Weekly Cut is now available, and it is now available twice": "Weekly Cut",
        "your Scan is now available\nRERUN  Región  IS NOW AVAILABLE": "Región",
        "Data on Demand run Brand Track is ready": "Brand Track",
        "run Weekly\nCut is now available": None,
        "your run   is now available": None,
    }
    check(notices.extract_report_name, cases)
