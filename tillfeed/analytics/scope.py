"""Fact table filters and helpers shared by reports and models.

Store and market rows cover overlapping sales, so summing both would double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillfeed.functions.measures import is_finite
from tillfeed.functions.text import name_join_key
from tillfeed.schemas import CELL_KEY, MARKET_TYPE, STORE_TYPE
from tillfeed.settings import Settings

SERIES_KEY = ["loc_id", "prod_id"]
# Exactly 52 weeks, so the prior-year date falls on the same weekday.
YEAR_OVER_YEAR_DAYS = 364


def filter_by_location_type(
    df: DataFrame, locations: DataFrame, loc_type: int
) -> DataFrame:
    return df.join(
        locations.filter(F.col("loc_type") == loc_type), "loc_id", "left_semi"
    )


def filter_known_products(df: DataFrame, products: DataFrame) -> DataFrame:
    return df.join(products, "prod_id", "left_semi")


def with_chain(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep rows for named stores and add the normalized store name as ``chain``."""
    stores = locations.filter(F.col("loc_type") == STORE_TYPE)
    chains = stores.select("loc_id", name_join_key("loc_name").alias("chain"))
    return df.join(chains.dropna(), "loc_id")


def filter_positive_quantities(facts: DataFrame) -> DataFrame:
    """Drop facts with negative (returned), zero or null quantities."""
    return facts.filter(F.col("trans_qty") > 0)


def aggregate_priced_market_sales(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Sum ``units`` and ``money`` per market, product and week over facts with both positive."""
    priced = filter_by_location_type(
        filter_positive_quantities(facts).filter(F.col("total_sales") > 0),
        locations,
        MARKET_TYPE,
    )
    return priced.groupBy(*CELL_KEY).agg(
        F.sum("trans_qty").alias("units"), F.sum("total_sales").alias("money")
    )


def filter_reported_units(staged: DataFrame, settings: Settings) -> DataFrame:
    """Keep staged rows with reported rather than derived units, so sales / units is a real price."""
    sales, units = F.col("sales"), F.col("eq_units")
    is_valid = (sales > 0) & (units > 0) & is_finite(sales) & is_finite(units)
    return staged.filter(is_valid & settings.unit_price().isNull())


def trailing_days_window(
    keys: list[str], start_days_ago: int | None, end_days_ago: int = 0
) -> WindowSpec:
    """Build a date range window, so gaps do not widen the frame. Expects one row per key and date."""
    date_window = Window.partitionBy(*keys).orderBy(F.unix_date("trans_date"))
    start = Window.unboundedPreceding if start_days_ago is None else -start_days_ago
    return date_window.rangeBetween(start, -end_days_ago)
