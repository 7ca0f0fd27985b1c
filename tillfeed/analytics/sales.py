"""Sales reports over the star schema.

All windows run over pre-aggregated rows, with partition sizes bounded by the date or brand count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.analytics.scope import (
    SERIES_KEY,
    YEAR_OVER_YEAR_DAYS,
    filter_by_location_type,
    trailing_days_window,
    filter_known_products,
    aggregate_priced_market_sales,
    filter_positive_quantities,
    with_chain,
)
from tillfeed.functions.measures import (
    QUANTITY_TOTAL_TYPE,
    ratio,
    sum_amount,
    sum_quantity,
)
from tillfeed.functions.text import report_label
from tillfeed.operators.joins import join_aggregate
from tillfeed.operators.stores import Geography, flatten_locations
from tillfeed.schemas import MARKET_TYPE, STORE_TYPE

TRAILING_WEEKS = (4, 13, 52)


def compute_brand_share(
    facts: DataFrame, locations: DataFrame, products: DataFrame, brands: DataFrame
) -> DataFrame:
    """Compute each brand's weekly volume, share and rank, separately for stores and markets."""
    stores_and_markets = locations.filter(
        F.col("loc_type").isin(STORE_TYPE, MARKET_TYPE)
    )
    week_window = Window.partitionBy("loc_type", "trans_date")
    quantity = F.col("trans_qty")
    return (
        facts.join(stores_and_markets, "loc_id")
        .groupBy("loc_type", "trans_date", "prod_id")
        .agg(*_total_aggregates())
        .join(products.join(brands, "brand_id"), "prod_id", "left")
        .groupBy("loc_type", "trans_date", report_label("brand_name").alias("brand"))
        .agg(*_total_aggregates())
        .withColumn("unit_share", ratio(quantity, F.sum(quantity).over(week_window)))
        .withColumn("unit_rank", F.rank().over(week_window.orderBy(quantity.desc())))
    )


def rollup_by_geography(facts: DataFrame, geography: Geography) -> DataFrame:
    """Roll up monthly store sales by state, county and city, including an overall total."""
    levels = ["state", "county", "city"]
    stores = flatten_locations(geography).filter(F.col("loc_type") == STORE_TYPE)
    depth = sum(1 - F.grouping(level) for level in levels)
    return (
        facts.groupBy("loc_id", _month_start())
        .agg(*_total_aggregates())
        .join(
            stores.select("loc_id", *(report_label(n).alias(n) for n in levels)),
            "loc_id",
        )
        .groupingSets(
            [["month_start", *levels[:n]] for n in range(4)], "month_start", *levels
        )
        .agg(
            depth.cast("int").alias("depth"),
            F.count("*").alias("n_stores"),
            *_total_aggregates(),
        )
        .fillna("", levels)
        .select("month_start", "depth", *levels, "n_stores", "trans_qty", "total_sales")
    )


def cube_by_attributes(
    facts: DataFrame, locations: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate market volume for every combination of flavour, strength and pack size."""
    attributes = ["flavour", "strength", "pack_cnt"]
    labels = products.select(
        "prod_id", *(report_label(name).alias(name) for name in attributes)
    )
    return (
        filter_by_location_type(
            facts.groupBy(*SERIES_KEY).agg(*_total_aggregates()), locations, MARKET_TYPE
        )
        .join(labels, "prod_id")
        .cube(*attributes)
        .agg(
            F.count_distinct("prod_id").alias("n_products"),
            F.count_distinct("loc_id").alias("n_markets"),
            *_total_aggregates(),
        )
        .fillna("", attributes)
    )


def rank_top_products(
    facts: DataFrame, locations: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each chain's top products per quarter. Each task applies the limit before shuffling."""
    quarter = F.trunc("trans_date", "quarter").alias("quarter_start")
    per_store = facts.groupBy(*SERIES_KEY, quarter).agg(
        sum_quantity().alias("trans_qty")
    )
    rank_window = Window.partitionBy("chain", "quarter_start").orderBy(
        F.desc("trans_qty"), "prod_id"
    )
    return (
        with_chain(per_store, locations)
        .groupBy("chain", "quarter_start", "prod_id")
        .agg(sum_quantity().alias("trans_qty"), F.count("*").alias("n_stores"))
        .join(products, "prod_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "chain",
            "quarter_start",
            "place",
            "prod_id",
            "prod_name",
            "trans_qty",
            "n_stores",
        )
    )


def distribution(
    facts: DataFrame, locations: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the share of a chain's active stores selling a product, and units per store-week."""
    # Count distinct dates with a day-of-month bitmask to avoid a second shuffle.
    day_bit = F.expr("shiftleft(1L, day(trans_date))")
    monthly_sales = (
        filter_positive_quantities(facts)
        .groupBy(*SERIES_KEY, _month_start())
        .agg(
            F.sum("trans_qty").alias("units"),
            F.bit_count(F.bit_or(day_bit)).alias("n_weeks"),
        )
    )
    selling_stores = (
        with_chain(monthly_sales, locations)
        .groupBy("chain", "month_start", "prod_id")
        .agg(
            F.count("*").alias("n_selling"),
            ratio(F.sum("units"), F.sum("n_weeks")).alias("velocity"),
        )
    )
    active_stores = (
        with_chain(
            filter_positive_quantities(facts)
            .select("loc_id", _month_start())
            .distinct(),
            locations,
        )
        .groupBy("chain", "month_start")
        .agg(F.count("*").alias("n_active"))
    )
    share = (F.col("n_selling") / F.col("n_active")).alias("distribution")
    return (
        filter_known_products(selling_stores, products)
        .transform(join_aggregate, active_stores, ["chain", "month_start"])
        .select(
            "chain",
            "month_start",
            "prod_id",
            "n_selling",
            "n_active",
            share,
            "velocity",
        )
    )


def compute_rolling_trends(
    facts: DataFrame, locations: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute weekly store volume per product, ``TRAILING_WEEKS`` sums and year-over-year ratio."""
    weekly = (
        filter_by_location_type(facts, locations, STORE_TYPE)
        .groupBy("prod_id", "trans_date")
        .agg(sum_quantity().alias("trans_qty"))
    )

    def running_total(days_ago: int) -> Column:
        return F.coalesce(
            F.sum("trans_qty").over(trailing_days_window(["prod_id"], None, days_ago)),
            F.lit(0),
        )

    # Subtracting running totals costs O(1) per row regardless of the window length.
    metrics = {
        f"qty_{weeks}w": running_total(0) - running_total(weeks * 7)
        for weeks in TRAILING_WEEKS
    }
    metrics["qty_year_ago"] = F.max("trans_qty").over(
        trailing_days_window(["prod_id"], YEAR_OVER_YEAR_DAYS, YEAR_OVER_YEAR_DAYS)
    )
    typed_metrics = {
        name: total.cast(QUANTITY_TOTAL_TYPE) for name, total in metrics.items()
    }
    trends = filter_known_products(weekly, products).withColumns(typed_metrics)
    return trends.withColumn("year_ratio", _year_over_year_ratio("trans_qty"))


def compute_same_store_growth(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare each chain's weekly volume year over year, using stores that reported both weeks."""
    year_ago = F.max("qty_now").over(
        trailing_days_window(["loc_id"], YEAR_OVER_YEAR_DAYS, YEAR_OVER_YEAR_DAYS)
    )
    comparable = (
        facts.groupBy("loc_id", "trans_date")
        .agg(sum_quantity().alias("qty_now"))
        .withColumn("qty_year_ago", year_ago)
        .dropna()
    )
    sums = (sum_quantity(name).alias(name) for name in ("qty_now", "qty_year_ago"))
    return (
        with_chain(comparable, locations)
        .groupBy("chain", "trans_date")
        .agg(F.count("*").alias("n_stores"), *sums)
        .withColumn("year_ratio", _year_over_year_ratio("qty_now"))
    )


def compute_promo_lift(
    facts: DataFrame,
    locations: DataFrame,
    products: DataFrame,
    lookback_days: int = 56,
    min_discount_percent: int = 10,
) -> DataFrame:
    """Compute each product's ratio of mean market units in promo weeks to regular weeks.

    The regular price is the maximum over the lookback window. Prices are compared in whole cents.
    """
    price_cents = F.expr("(money * 200 + units) div (units * 2)")
    regular_price = F.max("cents").over(
        trailing_days_window(SERIES_KEY, lookback_days, 1)
    )
    is_promo = F.col("cents") * 100 <= F.col("regular") * (100 - min_discount_percent)
    conditions = {"offer": is_promo, "regular": ~is_promo}
    per_product = (
        aggregate_priced_market_sales(facts, locations)
        .withColumn("cents", price_cents.cast("decimal(20,0)"))
        .withColumn("regular", regular_price)
        .dropna(subset="regular")
        .groupBy("prod_id")
        .agg(
            *(
                F.count_if(condition).alias(f"n_{label}")
                for label, condition in conditions.items()
            ),
            *(
                ratio(
                    F.sum(F.when(condition, F.col("units"))), F.count_if(condition)
                ).alias(f"{label}_units")
                for label, condition in conditions.items()
            ),
        )
        .withColumn("lift", F.col("offer_units") / F.col("regular_units"))
    )
    return filter_known_products(per_product, products)


def _total_aggregates() -> list[Column]:
    return [sum_quantity().alias("trans_qty"), sum_amount().alias("total_sales")]


def _month_start() -> Column:
    return F.trunc("trans_date", "month").alias("month_start")


def _year_over_year_ratio(current_column: str) -> Column:
    year_ago = F.col("qty_year_ago")
    return F.when(year_ago > 0, ratio(F.col(current_column), year_ago))
