"""Tests for graph, similarity and model properties that full-table comparisons do not cover."""

from __future__ import annotations

import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support.builders import make_df
from tests.support.compare import assert_rows_equal, to_sorted_tuples
from tillfeed.analytics import models, segments, word_sets
from tillfeed.analytics.duplicates import location_clusters
from tillfeed.analytics.quality import find_duplicate_loads
from tillfeed.analytics.similarity import match_similar_products, suggest_products
from tillfeed.analytics.sketches import brand_reach
from tillfeed.analytics.volume_index import volume_index
from tillfeed.schemas import DIM_LOCATION, DIM_PRODUCT, FACT_POS, STAGED_ROWS
from tillfeed.settings import FeedSpec, Settings


def week(offset: int) -> date:
    return date(2024, 1, 6) + timedelta(weeks=offset)


def make_stores_df(spark, count: int):
    return make_df(spark, DIM_LOCATION, [(loc_id, 1) for loc_id in range(count)])


def test_chain_of_address_and_store_code_changes_forms_one_cluster(spark):
    chain = [
        (n, 1, "Golf", f"code {n // 2}", f"street {(n + 1) // 2}", 1)
        for n in range(120)
    ]
    clusters = location_clusters(
        make_df(spark, DIM_LOCATION, [*chain, (500, 1, "Other", "code 1")])
    )
    assert set(to_sorted_tuples(clusters, "cluster_id", "cluster_size")) == {
        (0, 120),
        (500, 1),
    }


def test_finds_all_pairs_for_high_frequency_name(spark):
    names = ["a b c d"] * 150 + ["D, C, B, A, e"] * 70 + ["a b c x", None]
    pairs = match_similar_products(
        make_df(spark, DIM_PRODUCT, [(i, None, n) for i, n in enumerate(names)])
    )
    expected = [
        (a, b, 0.8 if a < 150 <= b else 1.0) for a, b in combinations(range(220), 2)
    ]
    assert sorted(map(tuple, pairs.collect())) == expected


def test_duplicate_load_detection_respects_null_position_and_row_multiplicity(spark):
    a, b = {"city": "x"}, {"county": "x"}
    files = [[a, a, b], [b, a, a], [a, b, b], [a, a, a], [a, a, {**b, "state": ""}]]
    rows = [
        {**row, "file_id": n, "vendor": "v"}
        for n, file in enumerate(files)
        for row in file
    ]
    result = find_duplicate_loads(make_df(spark, STAGED_ROWS, rows))
    assert to_sorted_tuples(result, "original_file_id") == [
        (0,),
        (0,),
        (2,),
        (3,),
        (4,),
    ]


def test_large_brand_reach_ignores_duplicates_and_row_order(spark):
    facts = spark.range(60_000).selectExpr(
        "id % 25000 AS loc_id",
        "id % 3 AS prod_id",
        "DATE '2024-01-06' AS trans_date",
        "1 AS trans_qty",
    )
    products = make_df(spark, DIM_PRODUCT, [(n, None, None, 7) for n in range(3)])
    baseline = to_sorted_tuples(
        brand_reach(facts.coalesce(1), products), "n_locations", "n_listings"
    )
    with_duplicates = brand_reach(facts.union(facts).repartition(5), products)
    assert to_sorted_tuples(with_duplicates, "n_locations", "n_listings") == baseline
    assert baseline[0] == pytest.approx((25_000, 60_000), rel=0.05)


def test_index_recovers_date_effects_within_each_connected_component(spark):
    effects = {0: 1, 1: 2, 2: 4, 5: 1, 6: 9, 9: 3}
    store_reports = [(10, [0, 1]), (700, [1, 2]), (3, [2]), (50, [5, 6]), (8, [9])]
    facts = [
        (loc_id, 1, week(n), size * effects[n])
        for loc_id, (size, weeks) in enumerate(store_reports)
        for n in weeks
    ]
    index = volume_index(make_df(spark, FACT_POS, facts), make_stores_df(spark, 5))
    assert [row[2] for row in to_sorted_tuples(index)] == pytest.approx(
        [0.5, 1, 2, 1 / 3, 3, 1]
    )


def test_held_out_brands_do_not_leak_into_training(spark):
    train_rows = [
        (1, None, "Kesk mint", 1),
        (2, None, "Kesk ice", 1),
        (3, None, "Torvelle mint", 2),
    ]

    def predict(held_out_brand: int):
        names = ["TORVEL berry", " kesk berry", "KESK BERRY", "", None]
        held_out_rows = [
            (10 + n, None, name, held_out_brand) for n, name in enumerate(names)
        ]
        products = make_df(spark, DIM_PRODUCT, train_rows + held_out_rows)
        result = models.predict_brands(products, F.col("prod_id") >= 10)
        return [
            brand
            for _, brand in to_sorted_tuples(result, "prod_id", "predicted_brand_id")
        ]

    assert predict(1) == predict(9) == [2, 1, 1, 1, 1]


def test_held_out_units_do_not_leak_into_training(spark):
    products = make_df(
        spark, DIM_PRODUCT, [(1, None, None, 5), (2, None, None, 5), (3,)]
    )

    def predict(held_out_units: float):
        rows = [(n, 1, 10.0) for n in range(1, 9)] + [
            (0, n, held_out_units) for n in (1, 2, 3)
        ]
        sales = [
            {"file_id": f, "prod_id": p, "eq_units": u, "sales": 50.0}
            for f, p, u in rows
        ]
        staged = make_df(spark, STAGED_ROWS, sales)
        settings = Settings((FeedSpec("a"),))
        result = models.predict_units(staged, products, settings, F.col("file_id") == 0)
        return [row.predicted_units for row in result.collect()]

    assert predict(1.0) + predict(99.0) == pytest.approx([10.0] * 6)


def test_future_weeks_do_not_leak_into_forecast(spark):
    products = make_df(spark, DIM_PRODUCT, [(1,)])

    def forecast(future_units: int):
        rng = random.Random(3)
        facts = [
            (1, 1, week(n), rng.randint(8, 12) if n < 26 else future_units)
            for n in range(30)
        ]
        result = models.forecast_units(make_df(spark, FACT_POS, facts), products)
        return result.select("trans_date", "forecast_qty")

    baseline = forecast(10)
    assert_rows_equal(baseline, forecast(1_000))
    weeks_in_range = [
        day for day, units in to_sorted_tuples(baseline) if 8 < units < 12
    ]
    assert weeks_in_range == [week(n) for n in range(26, 30)]


@pytest.mark.parametrize("n_mixes", [1, 2, 4])
def test_few_distinct_product_mixes_get_one_segment_each(spark, n_mixes):
    products = make_df(
        spark, DIM_PRODUCT, [{"prod_id": n, "strength": f"{n} MG"} for n in (1, 2)]
    )
    mixes = [0] * 40 + list(range(n_mixes))
    facts = [
        (loc_id, prod_id, week(0), (loc_id + 1) * units)
        for loc_id, mix in enumerate(mixes)
        for prod_id, units in ((1, 3), (2, mix))
    ]
    result = segments.cluster_stores(
        make_df(spark, FACT_POS, facts), make_stores_df(spark, 50), products
    )
    rows = result.collect()
    assert {row.segment for row in rows} == set(range(n_mixes))
    assert [row.distance for row in rows] == pytest.approx([0] * len(mixes), abs=1e-12)


def test_fills_empty_k_means_segments(spark):
    points = [([n / 4],) for n in (0, 0, 1, 2, 3, 3)]
    single_segment = spark.createDataFrame(points, "point array<double>").withColumn(
        "segment", F.lit(2)
    )
    filled = segments._fill_empty_segments(single_segment, 4)
    assert to_sorted_tuples(filled.distinct(), "segment") == [(0,), (1,), (2,), (3,)]


def test_mixes_differing_only_in_rare_strengths_get_separate_segments(spark):
    products = make_df(
        spark, DIM_PRODUCT, [{"prod_id": n, "strength": f"{n}"} for n in range(304)]
    )
    facts = [
        (loc_id, prod_id, week(0), 1) for loc_id in range(4) for prod_id in range(300)
    ]
    facts += [(loc_id, 300 + loc_id, week(0), 900) for loc_id in range(4)]
    result = segments.cluster_stores(
        make_df(spark, FACT_POS, facts), make_stores_df(spark, 4), products
    )
    assert to_sorted_tuples(result, "segment", "distance") == [
        (n, 0.0) for n in range(4)
    ]


def make_word_sets_df(spark, sets: list[set[str]]):
    rows = [(set_id, sorted(words)) for set_id, words in enumerate(sets)]
    return spark.createDataFrame(rows, "set_id long, words array<string>").coalesce(2)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(4, 5)])
def test_finds_all_similar_pairs_across_set_sizes(spark, threshold):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(150)]
    sets = [
        set(rng.sample(words, size))
        for size in (3, 6, 7, 8, 10, 13, 19, 26, 40, 60, 110)
    ]
    for _ in range(250):
        subset = {word for word in sorted(rng.choice(sets)) if rng.random() > 0.1}
        sets.append(subset | set(rng.sample(words, 1 + len(subset) // 15)))
    expected = [
        (a, b, len(left & right) / len(left | right))
        for a, left in enumerate(sets)
        for b, right in enumerate(sets[a:], a)
        if len(left & right) >= threshold * len(left | right)
    ]
    actual = word_sets.find_similar_pairs(make_word_sets_df(spark, sets), threshold)
    assert sorted(map(tuple, actual.collect())) == expected


def test_long_names_from_small_vocabulary_yield_few_candidates_and_no_skew(
    spark, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(1)
    words = [f"w{n}" for n in range(200)]

    def count_candidates_per_partition(sets: list[set[str]]) -> list[int]:
        sets_df = make_word_sets_df(spark, sets)
        pairs = word_sets.generate_long_set_candidates(
            sets_df, sets_df, Fraction(4, 5)
        ).filter("set_a != set_b")
        return [
            count
            for _, count in pairs.groupBy(F.spark_partition_id()).count().collect()
        ]

    assert (
        sum(
            count_candidates_per_partition(
                [set(rng.sample(words, 13)) for _ in range(8_000)]
            )
        )
        < 8_000
    )
    hot_key_counts = count_candidates_per_partition(
        [{*words[:11], f"a{n}", f"b{n}"} for n in range(1_500)]
    )
    assert max(hot_key_counts) < sum(hot_key_counts) / 3


def test_short_sets_only_get_join_keys_that_can_match_a_long_set(spark):
    sets = make_word_sets_df(
        spark, [{f"w{n}" for n in range(size)} for size in (6, 7, 8, 9)]
    )
    n_keys = F.size(word_sets._keys(Fraction(3, 5))).alias("n_keys")
    key_counts = sets.withColumn("size", F.size("words")).select("size", n_keys)
    assert to_sorted_tuples(key_counts) == [(6, 1), (7, 1), (8, 13), (9, 18)]


def test_short_and_long_names_match_at_threshold_boundary(spark):
    sizes = [(short, long) for short in range(6, 10) for long in range(10, 16)]
    cases = [
        (*pair, n_shared)
        for short, long in sizes
        for pair in ((short, long), (long, short))
        for n_shared in range(short - 2, short + 1)
    ]
    products = [
        {"prod_id": -n, "prod_name": name} for n, name in enumerate((None, "", "?"), 1)
    ]
    staged = [{"product": text} for text in (None, " ", "?")]
    expected = {"?": (1, None, None)}
    for prod_id, (description_size, name_size, n_shared) in enumerate(cases):
        words = [
            f"C{prod_id}W{n}" for n in range(description_size + name_size - n_shared)
        ]
        description = " ".join(words[:description_size])
        similarity = n_shared / len(words)
        products += [
            {"prod_id": prod_id, "prod_name": " ".join(words[-name_size:])}
        ] * 2
        staged += [{"product": description}] * 2
        expected[description] = (
            (2, prod_id, similarity) if similarity >= 0.6 else (2, None, None)
        )
    actual = suggest_products(
        make_df(spark, STAGED_ROWS, staged), make_df(spark, DIM_PRODUCT, products)
    )
    assert {row.description: row[1:] for row in actual.collect()} == expected
