"""Data quality checks on staging and the star schema: missing, duplicate, late or misdated data."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.analytics.scope import (
    SERIES_KEY,
    filter_known_products,
    filter_positive_quantities,
)
from tillfeed.functions.dates import nearest_saturday
from tillfeed.functions.measures import as_money, sum_amount
from tillfeed.functions.text import trimmed_key
from tillfeed.operators.joins import join_aggregate
from tillfeed.operators.keys import fingerprint
from tillfeed.operators.resolve import LOCATION_KEY, count_locations
from tillfeed.schemas import (
    CELL_KEY,
    DIM_BRAND,
    DIM_CITY,
    DIM_COUNTY,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_STATE,
    FACT_POS,
    FILE_KEY,
    SALE_COLUMNS,
    Table,
)
from tillfeed.scratch import materialize

# (table, referenced dimension) pairs. The join key is the dimension's first column.
STAR_FOREIGN_KEYS = (
    (FACT_POS, DIM_LOCATION),
    (FACT_POS, DIM_PRODUCT),
    (DIM_PRODUCT, DIM_BRAND),
    (DIM_LOCATION, DIM_CITY),
    (DIM_LOCATION, DIM_STATE),
    (DIM_LOCATION, DIM_COUNTY),
)


def find_duplicate_loads(staged: DataFrame) -> DataFrame:
    """Flag each vendor's duplicate files: those with the same multiset of rows, in any order.

    A file's fingerprint is its row count and the sums of two 64-bit row hashes. The sums aggregate
    map-side, which avoids sorting or collecting a file's rows and comparing files pairwise.
    """
    files = materialize(staged.groupBy(*FILE_KEY).agg(*fingerprint(SALE_COLUMNS)))
    content_key = ["vendor", "n_rows", "first_hash", "second_hash"]
    content_groups = files.groupBy(*content_key).agg(
        F.min("file_id").alias("original_file_id"), F.count("*").alias("n_copies")
    )
    is_duplicate = (F.col("file_id") != F.col("original_file_id")).alias("is_repeat")
    return join_aggregate(files, content_groups, content_key).select(
        *FILE_KEY, "n_rows", "original_file_id", "n_copies", is_duplicate
    )


def check_referential_integrity(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Count null keys, orphaned keys and unused dimension rows for ``STAR_FOREIGN_KEYS``."""

    def union_keys(table: Table, dimension: Table) -> DataFrame:
        key_column = dimension.columns[0]
        foreign_keys = read_table(table).select(key_column, F.lit(1), F.lit(False))
        primary_keys = read_table(dimension).select(key_column, F.lit(0), F.lit(True))
        placeholder_row = foreign_keys.sparkSession.range(1).select(
            F.lit(None), F.lit(0), F.lit(False)
        )
        return (
            foreign_keys.union(primary_keys)
            .union(placeholder_row)
            .toDF("id", "uses", "listed")
            .withColumns(
                {"table_name": F.lit(table.name), "column_name": F.lit(key_column)}
            )
        )

    n_references = F.col("uses")
    in_dimension = F.col("listed")
    is_orphan = F.col("id").isNotNull() & ~in_dimension
    return (
        reduce(
            DataFrame.union,
            (union_keys(*relationship) for relationship in STAR_FOREIGN_KEYS),
        )
        .groupBy("table_name", "column_name", "id")
        .agg(F.sum(n_references).alias("uses"), F.max(in_dimension).alias("listed"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(n_references).alias("n_rows"),
            F.sum(F.when(F.col("id").isNull(), n_references)).alias("n_null"),
            F.sum(F.when(is_orphan, n_references).otherwise(0)).alias("n_dangling"),
            F.count_if(is_orphan).alias("n_dangling_ids"),
            F.count_if(in_dimension & (n_references == 0)).alias("n_unused"),
        )
    )


def reconcile_fact_load(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Report per vendor the rows and sales the fact load drops or fans out, without running it."""
    has_date = F.col("dated")
    has_product = F.col("has_product")
    location_totals = staged.groupBy(
        "vendor",
        *LOCATION_KEY,
        F.col("week_ending").isNotNull().alias("dated"),
        F.col("prod_id").isNotNull().alias("has_product"),
    ).agg(
        F.count("*").alias("n_rows"),
        sum_amount(as_money(F.col("sales"))).alias("money"),
    )
    n_matches = F.col("n_locations")
    n_rows = F.col("n_rows")
    is_unmatched = has_date & (n_matches == 0)
    facts_per_row = F.when(
        has_date, F.greatest(n_matches, has_product.cast("int"))
    ).otherwise(0)
    return (
        count_locations(materialize(location_totals), locations)
        .groupBy("vendor")
        .agg(
            F.sum(n_rows).alias("n_staged"),
            F.sum(n_rows * (~has_date).cast("int")).alias("n_undated"),
            F.sum(n_rows * (is_unmatched & ~has_product).cast("int")).alias(
                "n_keyless"
            ),
            F.sum(n_rows * F.greatest(facts_per_row - 1, F.lit(0))).alias("n_extra"),
            F.sum(n_rows * facts_per_row).alias("n_fact"),
            F.sum(n_rows * (is_unmatched & has_product).cast("int")).alias(
                "n_unlocated"
            ),
            sum_amount("money").alias("staged_sales"),
            sum_amount(F.col("money") * facts_per_row).alias("fact_sales"),
        )
    )


def find_unresolved_locations(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the staged stores and markets that match zero or multiple locations."""
    trimmed_keys = [
        trimmed_key(name).alias(name) for name in ("store", "store_name", "address")
    ]
    staged_locations = staged.groupBy("vendor", "store_code", *trimmed_keys).agg(
        F.count("*").alias("n_rows"), F.max("loaded_at").alias("last_loaded_at")
    )
    return (
        count_locations(materialize(staged_locations), locations)
        .filter(F.col("n_locations") != 1)
        .select("vendor", *LOCATION_KEY, "n_locations", "n_rows", "last_loaded_at")
    )


def find_missing_weeks(facts: DataFrame) -> DataFrame:
    """Find gaps in each location's weekly facts, from its first week to the table's last week."""
    week = nearest_saturday(F.col("trans_date"))
    next_week = F.lead("week").over(Window.partitionBy("loc_id").orderBy("week"))
    gap_end = F.coalesce(F.date_sub("following", 7), facts.agg(F.max(week)).scalar())
    return (
        facts.select("loc_id", week.alias("week"))
        .dropna()
        .distinct()
        .withColumn("following", next_week)
        .withColumn("last_week", gap_end)
        .filter(F.col("last_week") > F.col("week"))
        .select(
            "loc_id",
            F.date_add("week", 7).alias("first_week"),
            "last_week",
            (F.datediff("last_week", "week") / 7).cast("int").alias("n_weeks"),
            F.col("following").isNull().alias("still_open"),
        )
    )


def summarize_arrival_delays(staged: DataFrame, grace_days: int = 7) -> DataFrame:
    """Summarize each vendor's delays in days from week end, and its late and out-of-order files.

    Files are pre-aggregated by vendor and delay, so the exact median runs over a histogram.
    """
    files = materialize(
        staged.groupBy(*FILE_KEY)
        .agg(F.max("week_ending").alias("week"), F.min("loaded_at").alias("arrived_at"))
        .dropna()
    )
    later_weeks_window = (
        Window.partitionBy("vendor")
        .orderBy(F.desc("week"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_week_arrivals = (
        files.groupBy("vendor", "week")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .select(
            "vendor",
            "week",
            F.min("arrived_at").over(later_weeks_window).alias("overtaken_at"),
        )
    )
    delay = F.datediff(F.col("arrived_at").cast("date"), "week")
    return (
        files.join(later_week_arrivals, ["vendor", "week"])
        .groupBy("vendor", delay.alias("delay"))
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("overtaken_at") < F.col("arrived_at")).alias(
                "n_overtaken"
            ),
        )
        .groupBy("vendor")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.percentile("delay", 0.5, F.col("n_files")).alias("median_delay"),
            F.max("delay").alias("max_delay"),
            F.sum(F.col("n_files") * (F.col("delay") > grace_days).cast("int")).alias(
                "n_late"
            ),
            F.sum("n_overtaken").alias("n_out_of_order"),
        )
    )


def summarize_week_drift(staged: DataFrame) -> DataFrame:
    """Break down the rows assigned to each ``week_ending`` by their actual transaction week."""
    week_total = F.sum("n_rows").over(Window.partitionBy("vendor", "week_ending"))
    return (
        staged.dropna(subset=["trans_date", "week_ending"])
        .groupBy(
            "vendor",
            "week_ending",
            nearest_saturday(F.col("trans_date")).alias("own_week"),
        )
        .agg(F.count("*").alias("n_rows"), F.count_distinct("file_id").alias("n_files"))
        .withColumn("row_share", F.col("n_rows") / week_total)
        .withColumn("shifted", F.col("own_week") != F.col("week_ending"))
    )


def find_volume_outliers(
    facts: DataFrame, products: DataFrame, factor: int = 5, min_weeks: int = 8
) -> DataFrame:
    """Find weekly quantities above ``factor`` times the median for their location and product."""
    series_window = Window.partitionBy(*SERIES_KEY)
    # Scale to whole hundredths, which doubles represent exactly, so the threshold test is exact.
    scaled_qty = (F.col("trans_qty") * 100).cast("double")
    median = F.col("median")
    outliers = (
        filter_positive_quantities(facts)
        .dropna(subset=SERIES_KEY)
        .groupBy(*CELL_KEY)
        .agg(F.sum("trans_qty").alias("trans_qty"), F.count("*").alias("n_facts"))
        .withColumns(
            {
                "median": F.median(scaled_qty).over(series_window),
                "n_weeks": F.count("*").over(series_window),
            }
        )
        .filter((F.col("n_weeks") >= min_weeks) & (scaled_qty > median * factor))
    )
    return filter_known_products(outliers, products).select(
        *CELL_KEY,
        "trans_qty",
        "n_facts",
        (median / 100).alias("median_qty"),
        (scaled_qty / median).alias("ratio"),
    )
