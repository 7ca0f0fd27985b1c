"""Sales reports over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillfeed.analytics import sales, sketches
from tillfeed.operators.stores import Geography
from tillfeed.schemas import DIM_BRAND, DIM_LOCATION, DIM_PRODUCT, FACT_POS, STAGED_ROWS
from tillfeed.sources.inputs import InputReader

_STAR = (FACT_POS, DIM_LOCATION, DIM_PRODUCT)


def weekly_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly volume and share, separately for stores and markets."""
    return sales.compute_brand_share(
        *map(InputReader(spark, data_dir).read, (*_STAR, DIM_BRAND))
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly store sales by state, county and city, with subtotals."""
    inputs = InputReader(spark, data_dir)
    return sales.rollup_by_geography(inputs.read(FACT_POS), Geography.read(inputs.read))


def product_attribute_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market volume by every combination of flavour, strength and pack size."""
    return sales.cube_by_attributes(*map(InputReader(spark, data_dir).read, _STAR))


def top_products_per_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each chain's ten best-selling products per quarter."""
    return sales.rank_top_products(*map(InputReader(spark, data_dir).read, _STAR))


def rolling_product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rolling 4-, 13- and 52-week store volume and year-ago volume."""
    return sales.compute_rolling_trends(*map(InputReader(spark, data_dir).read, _STAR))


def distribution_and_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's numeric distribution and sales velocity per chain and month."""
    return sales.distribution(*map(InputReader(spark, data_dir).read, _STAR))


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chain's weekly volume year over year, for stores that reported both weeks."""
    return sales.compute_same_store_growth(
        *map(InputReader(spark, data_dir).read, (FACT_POS, DIM_LOCATION))
    )


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price promotions in market data and measure each product's volume lift."""
    return sales.compute_promo_lift(*map(InputReader(spark, data_dir).read, _STAR))


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's distinct location and listing counts, per month and overall."""
    return sketches.brand_reach(
        *map(InputReader(spark, data_dir).read, (FACT_POS, DIM_PRODUCT))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit price quantiles per product, to validate the configured flat prices."""
    inputs = InputReader(spark, data_dir)
    staged_df = inputs.read(STAGED_ROWS)
    products_df = inputs.read(DIM_PRODUCT)
    return sketches.price_quantiles(staged_df, products_df, inputs.settings())


def approx_frequent_upcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the barcodes that account for at least 0.2% of their vendor's staged rows."""
    return sketches.compute_frequent_barcodes(
        InputReader(spark, data_dir).read(STAGED_ROWS)
    )
