"""Tests that compare approximations with exact values and evaluate models on held-out data."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal, records, run_sql
from tillfeed.analytics.sketches import QUANTILES
from tillfeed.jobs import models, models_sql, sales, sales_sql
from tillfeed.schemas import DIM_PRODUCT


def mean_absolute_log_error(pairs) -> float:
    return fmean(
        abs(math.log(float(predicted)) - math.log(float(actual)))
        for predicted, actual in pairs
    )


@pytest.mark.parametrize("job", [sales.approx_brand_reach])
def test_approx_brand_reach_is_close_to_exact_counts(run, data_dir):
    exact = run_sql(sales_sql.EXACT_BRAND_REACH_SQL, data_dir)
    assert_rows_equal(run.result.select("brand_id", "period", "n_facts"), exact)
    exact_by_key = {(row["brand_id"], row["period"]): row for row in exact}
    for row in records(run.result):
        for name in ("n_locations", "n_listings"):
            exact_count = exact_by_key[row["brand_id"], row["period"]][name]
            assert row[name] >= 1 and abs(row[name] - exact_count) <= max(
                2, exact_count / 10
            )


@pytest.mark.parametrize("job", [sales.approx_price_quantiles])
def test_price_quantiles_are_observed_prices_within_rank_tolerance(run, data_dir):
    prices = {
        r["prod_id"]: r["prices"]
        for r in run_sql(sales_sql.SORTED_PRICES_SQL, data_dir)
    }
    rows = records(run.result)
    assert {row["prod_id"]: row["n_rows"] for row in rows} == {
        k: len(v) for k, v in prices.items()
    }
    for row in rows:
        assert row["p10"] <= row["p50"] <= row["p90"]
        product_prices = prices[row["prod_id"]]
        tolerance = row["n_rows"] / 100 + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(product_prices, row[name]) + 1
            max_rank = bisect_right(product_prices, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(product_prices)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("job", [models.like_for_like_index])
def test_volume_index_matches_dense_least_squares_fit(run, data_dir):
    weekly = pd.DataFrame(run_sql(models_sql.WEEKLY_STORE_VOLUME_SQL, data_dir))
    design = pd.get_dummies(weekly.trans_date, dtype=float).assign(
        target=np.log(weekly.units)
    )
    demeaned = design - design.groupby(weekly.loc_id).transform("mean")
    target = demeaned.pop("target")
    effects = np.linalg.lstsq(demeaned, target, rcond=1e-9)[0]
    store_counts = weekly.trans_date.value_counts()
    actual = {row.trans_date: row for row in run.result.collect()}
    assert {day: row.n_stores for day, row in actual.items()} == store_counts.to_dict()
    indexes = [actual[day].volume_index for day in demeaned.columns]
    assert indexes == pytest.approx(np.exp(effects), rel=1e-8)


@pytest.mark.parametrize("job", [models.learn_product_brands])
def test_predicts_brands_from_product_names(run, data_dir):
    held_out = run_sql(models_sql.HELD_OUT_PRODUCTS_SQL, data_dir)
    assert_rows_equal(run.result.select("prod_id", "brand_id"), held_out)
    rows = records(run.result)
    train_brands = {
        row["brand_id"]
        for row in read_rows(data_dir, DIM_PRODUCT)
        if row["prod_id"] % 5
    }
    assert {row["predicted_brand_id"] for row in rows} <= train_brands - {None}
    is_correct = [
        r["predicted_brand_id"] == r["brand_id"]
        for r in rows
        if r["brand_id"] is not None
    ]
    assert len(is_correct) < 50 or fmean(is_correct) >= 0.8


@pytest.mark.parametrize("job", [models.learn_units_from_sales])
def test_learned_prices_halve_error_of_flat_price_baseline(run, data_dir):
    held_out = run_sql(models_sql.HELD_OUT_SALES_SQL, data_dir)
    assert_rows_equal(run.result.drop("predicted_units"), held_out)
    rows = run.result.collect()
    assert all(0 < row.predicted_units < math.inf for row in rows)
    if len(rows) >= 300:
        baseline_error = mean_absolute_log_error(
            (row.sales / 3.67, row.eq_units) for row in rows
        )
        assert (
            mean_absolute_log_error((row.predicted_units, row.eq_units) for row in rows)
            <= baseline_error / 2
        )


@pytest.mark.parametrize("job", [models.forecast_weekly_units])
def test_forecast_beats_naive_last_week_baseline(run, data_dir):
    expected = run_sql(models_sql.HELD_OUT_WEEKS_SQL, data_dir)
    assert_rows_equal(run.result.drop("forecast_qty"), expected)
    rows = run.result.collect()
    assert all(0 < row.forecast_qty < math.inf for row in rows)
    forecast_pairs = [
        (row.forecast_qty, row.actual_qty) for row in rows if row.actual_qty
    ]
    if len(forecast_pairs) >= 300:
        baseline_pairs = (
            (r["cutoff_qty"], r["actual_qty"]) for r in expected if r["actual_qty"]
        )
        assert mean_absolute_log_error(forecast_pairs) <= 0.9 * mean_absolute_log_error(
            baseline_pairs
        )


@pytest.mark.parametrize("job", [models.segment_stores])
def test_segments_are_compact_with_correct_centroid_distances(run, data_dir):
    units = pd.DataFrame(run_sql(models_sql.STORE_STRENGTH_UNITS_SQL, data_dir))
    units = units.pivot(index="loc_id", columns="strength", values="units").fillna(0)
    mixes = units.div(units.sum(axis=1), axis=0)
    result = pd.DataFrame(records(run.result))
    result = result.set_index("loc_id").sort_index()
    assert list(result.index) == list(mixes.index)
    assert list(result.trans_qty.astype(float)) == pytest.approx(
        list(units.sum(axis=1))
    )
    n_mixes = len(mixes.round(12).drop_duplicates())
    assert set(result.segment) == set(range(min(4, n_mixes)))
    assert (
        len(mixes.round(12).assign(segment=result.segment).drop_duplicates()) == n_mixes
    )
    distances = np.linalg.norm(
        mixes - mixes.groupby(result.segment).transform("mean"), axis=1
    )
    assert list(result.distance) == pytest.approx(distances, abs=1e-9)
    if len(mixes) >= 100:
        assert (distances**2).sum() <= 0.75 * (
            (mixes - mixes.mean()) ** 2
        ).to_numpy().sum()
