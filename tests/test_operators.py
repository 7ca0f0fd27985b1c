"""Tests for the generic operators, checked against brute-force results on small inputs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support.builders import make_df
from tests.support.compare import to_sorted_tuples
from tillfeed.operators import joins
from tillfeed.operators.keys import with_surrogate_ids, with_sequential_ids
from tillfeed.operators.matching import match_products, rematch_unknown, repair_products
from tillfeed.operators.resolve import build_audit_rows
from tillfeed.operators.stores import Geography, find_new_stores
from tillfeed.schemas import (
    DIM_CITY,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_STATE,
    FEED_LINES,
    STAGED_ROWS,
)
from tillfeed.settings import FeedSpec, Settings


def make_geography(spark, rows_by_table: dict) -> Geography:
    return Geography.read(
        lambda table: make_df(spark, table, rows_by_table.get(table, ()))
    )


def test_wildcard_join_matches_null_or_equal_keys(spark):
    values = list(product(["x", "y", None], repeat=2))
    rows = [(i, *pair) for i, pair in enumerate(values)]
    left_df = spark.createDataFrame(rows, "i int, a string, b string")
    right_df = joins.expand_wildcards(left_df.withColumnRenamed("i", "j"), ["a", "b"])
    expected = [
        (i, j)
        for (i, left), (j, right) in product(enumerate(values), repeat=2)
        if all(
            left_key in (None, right_key) for left_key, right_key in zip(left, right)
        )
    ]
    assert (
        to_sorted_tuples(
            joins.join_null_safe(left_df, right_df, ["a", "b"], "inner"), "i", "j"
        )
        == expected
    )


def test_substring_join_finds_all_matches_of_any_length(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab%é😀", k=rng.randint(0, 90))) for _ in range(60)]
    needles = {
        text[rng.randint(0, 5) :][: rng.randint(1, 80)] for text in texts * 2
    } - {""}
    needles |= {needle + "a" for needle in needles} | {"absent", "%"}
    pairs = joins.find_substring_pairs(
        spark.createDataFrame([(n,) for n in [*needles, "%", None]], "needle string"),
        spark.createDataFrame([(t,) for t in [*texts, texts[0], None]], "text string"),
    )
    expected = {
        (needle, text) for needle in needles for text in texts if needle in text
    }
    assert to_sorted_tuples(pairs, "needle", "text") == sorted(expected)


def test_as_of_join_carries_running_max_across_hours(spark):
    rng = random.Random(2)
    times = [datetime(2025, 3, 9) + timedelta(minutes=20 * n) for n in range(90)]
    events = [
        (rng.choice("ab"), rng.choice(times), rng.randint(0, 999)) for _ in range(40)
    ]
    probes = list(product("abc", times))
    actual = joins.running_max_as_of(
        spark.createDataFrame(probes * 2, "key string, at timestamp_ntz"),
        spark.createDataFrame(events, "key string, at timestamp_ntz, value int"),
    )
    assert to_sorted_tuples(actual) == [
        (
            key,
            as_of,
            max((v for k, t, v in events if k == key and t <= as_of), default=None),
        )
        for key, as_of in probes
    ]


@pytest.mark.parametrize(
    ("existing", "floor"), [([], 0), ([-5], 0), ([3, 2**40], 2**40)]
)
def test_surrogate_ids_are_unique_above_existing_and_partition_independent(
    spark, existing, floor
):
    dim_df = make_df(spark, DIM_STATE, [(state_id,) for state_id in existing])
    names = spark.range(5_000).select(F.col("id").cast("string").alias("name"))
    first, second = (
        to_sorted_tuples(
            with_surrogate_ids(names.repartition(n), ["name"], dim_df, "state_id")
        )
        for n in (1, 7)
    )
    ids = {state_id for _, state_id in first}
    assert first == second and len(ids) == 5_000 and min(ids) > floor


def test_sequential_ids_are_consecutive_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(1_000).select((-F.col("id")).alias("rank")).repartition(5)
    numbered = with_sequential_ids(
        df, ["rank"], make_df(spark, DIM_STATE, [(40,)]), "state_id"
    )
    assert sorted(map(tuple, numbered.collect())) == [
        (n - 999, 41 + n) for n in range(1_000)
    ]


def test_matching_prefers_lowest_tier_and_only_exact_matches_fan_out(spark):
    barcodes = [
        "850000000017",
        "00850000000024",
        "0850000000031",
        "00850000000024 ",
        None,
        " ",
    ]
    products = make_df(spark, DIM_PRODUCT, enumerate(barcodes, 1))
    cases = {
        " 850000000017\t": [(1, 1)],
        "00850000000024": [(2, 1), (4, 1)],
        "085000000002": [(2, 2)],
        "850000000024": [(2, 3)],
        "85000000001.0": [(1, 4)],
        "850000000031.0": [(3, 5)],
        **{unknown: [(0, None)] for unknown in ("1.2.3", " ", None)},
    }
    rows = [{"line_no": n, "product_upc": barcode} for n, barcode in enumerate(cases)]
    lines = make_df(spark, FEED_LINES, rows)
    expected = [
        (n, *match) for n, matches in enumerate(cases.values()) for match in matches
    ]
    assert (
        to_sorted_tuples(
            match_products(lines, products), "line_no", "prod_id", "match_tier"
        )
        == expected
    )


def test_repair_updates_only_unknown_products_and_is_idempotent(spark):
    products = make_df(spark, DIM_PRODUCT, [(1, "111"), (2, "222"), (3, "222")])
    rows = [(1, "222"), (0, " 222"), (0, " 222"), (None, "111.0"), (99, "111")]
    rows += [(None, "9"), (0, None)]
    staged = make_df(
        spark, STAGED_ROWS, [{"prod_id": p, "product_upc": u} for p, u in rows]
    )
    repaired = repair_products(staged, rematch_unknown(staged, products))
    assert to_sorted_tuples(repaired, "prod_id", "product_upc") == [
        (0, None),
        (1, "111"),
        (1, "111.0"),
        (1, "222"),
        (2, " 222"),
        (2, " 222"),
        (None, "9"),
    ]
    rematched = rematch_unknown(repaired, products)
    assert to_sorted_tuples(rematched, "product_upc", "prod_id") == [("", 0), ("9", 0)]


def test_locations_resolve_by_store_code_address_or_name(spark):
    geography = make_geography(
        spark,
        {
            DIM_CITY: [(1, "OAKBY", "73301"), (2, "OAKBY", "78701")],
            DIM_STATE: [(1, "VALE")],
            DIM_LOCATION: [
                (10, 1, "CHAIN A", "7", "1 MAIN ST"),
                (11, 1, "CHAIN A", "7", "2 OAK ST"),
                (20, 2, "NORTH METRO"),
            ],
        },
    )
    store = {"store": "Chain A", "store_code": "7", "city": "oakby"}
    sales = [
        {**store, "address": "1 main st", "postal_code": "78701", "state": "vale"},
        store,
        {**store, "store_code": "07", "postal_code": "99999"},
        {"store_name": " North Metro"},
        {**store, "store_name": "chain a", "city": None},
        {},
    ]
    staged = make_df(
        spark, STAGED_ROWS, [{**sale, "file_id": n} for n, sale in enumerate(sales)]
    )
    assert to_sorted_tuples(
        build_audit_rows(staged, geography), "file_id", "loc_id", "city_id", "keys_used"
    ) == [
        (0, 10, 2, "STORE_CODE CITY+POSTAL STATE ADDRESS"),
        (1, 10, 1, "STORE_CODE CITY_ONLY"),
        (1, 11, 1, "STORE_CODE CITY_ONLY"),
        (2, None, None, "STORE_CODE"),
        (3, 20, None, "STORE_NAME"),
        (4, 10, None, "STORE_CODE STORE_NAME"),
        (4, 11, None, "STORE_CODE STORE_NAME"),
        (5, None, None, ""),
    ]


def test_empty_location_dimension_yields_each_new_store_once(spark):
    store_keys = [
        ("a", "k2"),
        ("a", " K2\t"),
        ("a", ""),
        ("unlisted", " "),
        ("unlisted", None),
    ]
    lines = [
        {"file_id": 1, "line_no": 1, "vendor": v, "store_code": code}
        for v, code in store_keys
    ]
    settings = Settings((FeedSpec("a", chain="Chain A"),))
    new_stores = find_new_stores(
        make_df(spark, FEED_LINES, lines), make_geography(spark, {}), settings
    )
    expected = [("CHAIN A", "", 1), ("CHAIN A", "K2", 2)]
    assert to_sorted_tuples(new_stores, "store", "store_code", "n_lines") == expected
