"""Jobs that fit models. Prediction jobs also return holdout ground truth for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.analytics import models
from tillfeed.analytics.segments import cluster_stores
from tillfeed.analytics.volume_index import volume_index
from tillfeed.schemas import DIM_LOCATION, DIM_PRODUCT, FACT_POS, STAGED_ROWS
from tillfeed.sources.inputs import InputReader

# IDs divisible by this value form the holdout set: excluded from training and predicted instead.
HOLD_OUT_EVERY = 5

_STAR = (FACT_POS, DIM_LOCATION, DIM_PRODUCT)


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a weekly volume index that controls for stores joining, leaving or pausing."""
    return volume_index(
        *map(InputReader(spark, data_dir).read, (FACT_POS, DIM_LOCATION))
    )


def learn_product_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on product names to suggest a brand for products that have none."""
    return models.predict_brands(
        InputReader(spark, data_dir).read(DIM_PRODUCT), _is_holdout("prod_id")
    )


def learn_units_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price per product to derive units more accurately than with a single flat price."""
    inputs = InputReader(spark, data_dir)
    staged_rows = inputs.read(STAGED_ROWS)
    products = inputs.read(DIM_PRODUCT)
    return models.predict_units(
        staged_rows, products, inputs.settings(), _is_holdout("file_id")
    )


def learn_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's price elasticity from market data."""
    return models.estimate_price_elasticity(
        *map(InputReader(spark, data_dir).read, _STAR)
    )


def forecast_weekly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of units per location and product, to impute and check late files."""
    return models.forecast_units(
        *map(InputReader(spark, data_dir).read, (FACT_POS, DIM_PRODUCT))
    )


def segment_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by product strength mix, for assortment planning."""
    return cluster_stores(*map(InputReader(spark, data_dir).read, _STAR))


def _is_holdout(id_column: str) -> Column:
    return F.col(id_column) % HOLD_OUT_EVERY == 0
