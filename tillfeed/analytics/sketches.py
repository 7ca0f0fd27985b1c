"""Brand reach, price quantiles and frequent barcodes, from aggregates that combine map-side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.analytics.scope import (
    filter_reported_units,
    filter_known_products,
    filter_positive_quantities,
)
from tillfeed.functions.text import stripped
from tillfeed.operators.joins import join_aggregate
from tillfeed.scratch import materialize
from tillfeed.settings import Settings

# 2**13 registers give a standard error of about 1.2%, and small counts are nearly exact.
HLL_PRECISION_BITS = 13
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The rank error of a quantile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 1_000


def brand_reach(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct locations and listings per brand from monthly and merged HLL sketches."""
    product_brands = products.select("prod_id", "brand_id").dropna()
    sketch_inputs = {
        "n_locations": F.col("loc_id"),
        "n_listings": F.xxhash64("loc_id", "prod_id"),
    }
    return (
        filter_positive_quantities(facts)
        .dropna(subset="loc_id")
        .join(product_brands, "prod_id")
        .groupBy("brand_id", F.trunc("trans_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_facts"),
            *(
                F.hll_sketch_agg(column, HLL_PRECISION_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
        .withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("brand_id", "period")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            *(_estimate_cardinality(name).alias(name) for name in sketch_inputs),
        )
    )


def price_quantiles(
    staged: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate ``QUANTILES`` of each product's unit price, using feeds that report units."""
    price = F.col("sales") / F.col("eq_units")
    price_stats = (
        filter_reported_units(staged, settings)
        .groupBy("prod_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx(
                price, list(QUANTILES.values()), PERCENTILE_ACCURACY
            ).alias("prices"),
        )
    )
    return filter_known_products(price_stats, products).select(
        "prod_id",
        "n_rows",
        *(F.col("prices")[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def compute_frequent_barcodes(staged: DataFrame, one_in: int = 500) -> DataFrame:
    """Return barcodes that account for at least ``1 / one_in`` of their vendor's rows.

    Counts are exact. Barcode cardinality is low relative to row count, so a sketch saves little.
    """
    counts = materialize(
        staged.groupBy("vendor", stripped("product_upc").alias("product_upc"))
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("product_upc") != "")
    )
    totals = counts.groupBy("vendor").agg(F.sum("n_rows").alias("vendor_rows"))
    is_frequent = F.col("n_rows") * one_in >= F.col("vendor_rows")
    return join_aggregate(counts, totals, ["vendor"]).filter(is_frequent)


def _estimate_cardinality(sketch_column: str) -> Column:
    """Estimate the distinct count. The self-union makes it independent of insertion order."""
    merged = F.hll_union_agg(sketch_column)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
