"""Lightweight models that impute missing feed data. Parameters are tables fitted by aggregation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.analytics.scope import (
    SERIES_KEY,
    YEAR_OVER_YEAR_DAYS,
    filter_reported_units,
    filter_known_products,
    aggregate_priced_market_sales,
    filter_positive_quantities,
)
from tillfeed.functions.text import words
from tillfeed.operators.joins import join_aggregate, join_null_safe
from tillfeed.schemas import CELL_KEY
from tillfeed.scratch import materialize
from tillfeed.settings import Settings

# Prefix lengths used as features, since product names often start with a truncated brand name.
BRAND_PREFIX_LENGTHS = (4, 6, 8)
# Fallback unit price when there is no training data.
FLAT_UNIT_PRICE = 3.67
# A price estimate from n files gets weight n / (n + PRICE_PRIOR_WEIGHT) against its parent level.
PRICE_PRIOR_WEIGHT = 0.5
# Minimum sum of squared log-price deviations needed to estimate a brand's elasticity.
MIN_PRICE_VARIATION = 1e-6
# Half-life of the exponential weighting used to estimate a series' level.
LEVEL_HALF_LIFE_DAYS = 182
# Ridge penalty that shrinks trend and seasonality to 0 when history is too short to separate them.
SEASONALITY_PENALTY = 10.0


def predict_brands(products: DataFrame, is_holdout: Column) -> DataFrame:
    """Predict a brand from the product name for unbranded products and the holdout set.

    Each name feature votes for its most frequent brand, weighted by the feature's precision.
    Votes are aggregated to one row per feature, so common words do not fan out the join.
    """
    is_train = F.col("brand_id").isNotNull() & ~is_holdout
    train_df = products.filter(is_train)
    predict_df = products.filter(~is_train)
    top_brand = F.min(F.struct((-F.col("count")).alias("rarity"), "brand_id")).brand_id
    precision = F.max("count") / (F.sum("count") + 1)
    votes = (
        _extract_name_features(train_df)
        .groupBy("clue", "brand_id")
        .count()
        .groupBy("clue")
        .agg(
            top_brand.alias("brand_id"),
            (precision**4 * 1e9).cast("bigint").alias("weight"),
        )
    )
    predictions = (
        _extract_name_features(predict_df.drop("brand_id"))
        .transform(join_aggregate, votes, ["clue"])
        .groupBy("prod_id", "brand_id")
        .agg(F.sum("weight").alias("count"))
        .groupBy("prod_id")
        .agg(top_brand.alias("voted"))
    )
    fallback = train_df.groupBy("brand_id").count().agg(top_brand).scalar()
    return predict_df.join(predictions, "prod_id", "left").select(
        "prod_id", "brand_id", F.coalesce("voted", fallback).alias("predicted_brand_id")
    )


def predict_units(
    staged: DataFrame, products: DataFrame, settings: Settings, is_holdout: Column
) -> DataFrame:
    """Predict units per product for each holdout file from its sales and an estimated price.

    A product's median price over the training files is shrunk towards its brand's, which is shrunk
    towards the global median. Unseen products therefore fall back to the brand or global price.
    """
    file_totals = materialize(
        filter_reported_units(staged, settings)
        .groupBy("file_id", "prod_id")
        .agg(F.sum("sales").alias("sales"), F.sum("eq_units").alias("eq_units"))
        .join(products.select("prod_id", "brand_id"), "prod_id")
    )
    train_df = file_totals.filter(~is_holdout)
    predict_df = file_totals.filter(is_holdout)
    median = F.percentile_approx(F.log("sales") - F.log("eq_units"), 0.5)
    global_median = F.coalesce(
        train_df.agg(median).scalar(), F.lit(math.log(FLAT_UNIT_PRICE))
    )
    priced = predict_df.withColumn("log_price", global_median)
    for level in ("brand_id", "prod_id"):
        weight = F.count("*") / (F.count("*") + PRICE_PRIOR_WEIGHT)
        estimates = train_df.groupBy(level).agg(
            median.alias("median"), weight.alias("trust")
        )
        adjustment = F.coalesce(
            F.col("trust") * (F.col("median") - F.col("log_price")), F.lit(0.0)
        )
        priced = (
            join_null_safe(priced, estimates, [level], "left")
            .withColumn("log_price", F.col("log_price") + adjustment)
            .drop("median", "trust")
        )
    predicted = (F.col("sales") / F.exp("log_price")).alias("predicted_units")
    return priced.select("file_id", "prod_id", "sales", "eq_units", predicted)


def estimate_price_elasticity(
    facts: DataFrame, locations: DataFrame, products: DataFrame
) -> DataFrame:
    """Regress log units on log price per brand, with a fixed effect per market-product pair."""
    units = F.col("units").cast("double")
    x = F.log(F.col("money").cast("double") / units)
    y = F.log(units)
    n_cells = F.count("*")
    variation = F.sum("xx")
    return (
        aggregate_priced_market_sales(facts, locations)
        .groupBy(*SERIES_KEY)
        .agg(
            n_cells.alias("n_cells"),
            (F.var_pop(x) * n_cells).alias("xx"),
            (F.covar_pop(x, y) * n_cells).alias("xy"),
        )
        .filter(F.col("n_cells") > 1)
        .join(products.select("prod_id", "brand_id").dropna(), "prod_id")
        .groupBy("brand_id")
        .agg(
            F.count("*").alias("n_series"),
            F.sum("n_cells").alias("n_cells"),
            F.when(variation >= MIN_PRICE_VARIATION, F.sum("xy") / variation).alias(
                "elasticity"
            ),
        )
    )


def forecast_units(facts: DataFrame, products: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast the last ``weeks`` weeks from earlier facts and return them alongside the actuals.

    Log units are modelled as a per-series level plus a shared trend and yearly seasonality.
    """
    cutoff = F.date_sub(facts.agg(F.max("trans_date")).scalar(), 7 * weeks)
    weekly = (
        filter_positive_quantities(facts)
        .dropna(subset="loc_id")
        .groupBy(*CELL_KEY)
        .agg(F.sum("trans_qty").alias("actual_qty"))
    )
    actuals = materialize(
        filter_known_products(weekly, products).withColumn(
            "day", F.datediff("trans_date", cutoff)
        )
    )
    day = F.col("day")
    history = actuals.filter(day <= 0).withColumn("y", F.log("actual_qty"))
    seasonal_trend = _fit_trend_and_seasonality(history)
    weight = F.pow(2.0, day / LEVEL_HALF_LIFE_DAYS)
    level = F.try_divide(F.sum(weight * (F.col("y") - seasonal_trend)), F.sum(weight))
    return (
        history.groupBy(*SERIES_KEY)
        .agg(
            level.alias("level"),
            F.max(F.when(day == 0, F.col("trans_date"))).alias("cutoff"),
        )
        .dropna(subset="cutoff")
        .withColumn("day", F.explode(F.lit([7 * week for week in range(1, weeks + 1)])))
        .join(actuals.filter(day > 0), [*SERIES_KEY, "day"], "left")
        .select(
            *SERIES_KEY,
            F.date_add("cutoff", day).alias("trans_date"),
            "actual_qty",
            F.exp(F.col("level") + seasonal_trend).alias("forecast_qty"),
        )
    )


def _fit_trend_and_seasonality(history: DataFrame) -> Column:
    """Fit the shared trend and seasonality on within-series variation, as a function of ``day``."""
    years = F.col("day") / YEAR_OVER_YEAR_DAYS
    terms = [years, F.sin(2 * math.pi * years), F.cos(2 * math.pi * years)]
    moments = {
        f"m{i}{j}": F.covar_pop(term, other) * F.count("*")
        for i, term in enumerate(terms)
        for j, other in enumerate([*terms, F.col("y")])
    }
    per_series = history.groupBy(*SERIES_KEY).agg(
        *(m.alias(name) for name, m in moments.items())
    )
    totals = (
        per_series.agg(*(F.sum(name).alias(name) for name in moments))
        .fillna(0.0)
        .first()
    )
    system = np.array(totals).reshape(len(terms), -1)
    slopes = np.linalg.solve(
        system[:, :-1] + SEASONALITY_PENALTY * np.eye(len(terms)), system[:, -1]
    )
    return sum(term * slope for term, slope in zip(terms, slopes.tolist()))


def _extract_name_features(products: DataFrame) -> DataFrame:
    """Explode product names into ``clue`` features: each word, the first word and its prefixes."""
    first_word = F.concat(F.lit("^"), F.get("words", 0))
    prefixes = F.array(
        F.concat(first_word, F.lit("$")),
        *(first_word.substr(1, n + 1) for n in BRAND_PREFIX_LENGTHS),
    )
    features = F.array_distinct(F.array_compact(F.concat("words", prefixes)))
    return products.withColumn("words", words("prod_name")).withColumn(
        "clue", F.explode(features)
    )
