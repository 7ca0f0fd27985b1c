"""Match feed barcodes to products using the match tiers in ``functions.barcodes``.

Feeds repeat a few barcodes very often, so the tiers are evaluated once per distinct barcode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.barcodes import (
    EXACT_TIER,
    NUMERIC_TIERS,
    MATCH_TIERS,
    as_whole_number,
    tier_keys,
)
from tillfeed.functions.text import non_blank, or_empty, stripped
from tillfeed.operators.joins import (
    join_aggregate,
    join_null_safe,
    resolve_distinct,
    hint_shuffle_join,
)
from tillfeed.operators.listings import concat_sorted_items
from tillfeed.schemas import FILE_KEY, UNKNOWN_PRODUCT
from tillfeed.scratch import materialize

# Join key for repairs: the product id that a row was loaded with, and its stripped barcode.
_STALE_KEY = ["stale_id", "barcode"]


def require_products(products_df: DataFrame) -> DataFrame:
    """Raise if the product table is empty, as every sale would map to the unknown product."""
    if products_df.isEmpty():
        raise ValueError("dim_product is empty")
    return products_df


def build_barcode_index(products_df: DataFrame) -> DataFrame:
    """Return one row per tier and match key, with the count and id range of matching products."""
    return (
        products_df.select("prod_id", stripped("upc").alias("upc"))
        .select("prod_id", F.inline(tier_keys(F.col("upc"))))
        .filter(F.col("match_key") != "")
        .groupBy("match_tier", "match_key")
        .agg(
            F.count("*").alias("n_products"),
            F.min("prod_id").alias("lowest_prod_id"),
            F.max("prod_id").alias("highest_prod_id"),
        )
    )


def explode_match_tiers(barcodes_df: DataFrame) -> DataFrame:
    """Repeat each row per ``match_tier``, with the ``match_key`` of its stripped barcode."""
    tier = F.col("match_tier")
    barcode = F.col("product_upc")
    return barcodes_df.withColumn(
        "match_tier", F.explode(F.lit(list(MATCH_TIERS)))
    ).withColumn(
        "match_key",
        F.when(tier.isin(*NUMERIC_TIERS), as_whole_number(barcode)).otherwise(barcode),
    )


def join_barcode_index(
    barcodes_df: DataFrame, products_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Explode barcodes by match tier and join them to the products' barcode index."""
    index_df = hint_shuffle_join(build_barcode_index(products_df))
    return join_aggregate(
        explode_match_tiers(barcodes_df), index_df, ["match_tier", "match_key"], how
    )


def find_best_matches(barcodes_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add the lowest matching tier and that tier's lowest product id to each row.

    Rows must be distinct and have a stripped ``product_upc``. ``n_matches`` is the number of rows
    that a line with this barcode fans out to.
    """
    tier = F.col("match_tier")
    matched_tier = F.when(F.col("n_products").isNotNull(), tier)
    return (
        join_barcode_index(barcodes_df, products_df, "left")
        .groupBy(*barcodes_df.columns)
        .agg(
            F.coalesce(
                F.min_by("lowest_prod_id", matched_tier), F.lit(UNKNOWN_PRODUCT)
            ).alias("prod_id"),
            F.min(matched_tier).alias("match_tier"),
            F.coalesce(
                F.max(F.when(tier == EXACT_TIER, F.col("n_products"))), F.lit(1)
            ).alias("n_matches"),
        )
    )


def match_products(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Strip ``product_upc`` and add ``prod_id`` and ``match_tier`` (0 and null if unmatched).

    A line is repeated for every product that matches its barcode exactly.
    """
    exact_lookup_df = products_df.select(
        non_blank("upc").alias("product_upc"), F.col("prod_id").alias("exact_id")
    )

    def find_all_matches(barcodes_df: DataFrame) -> DataFrame:
        return (
            find_best_matches(barcodes_df, products_df)
            .join(hint_shuffle_join(exact_lookup_df), "product_upc", "left")
            .select(
                "product_upc",
                F.coalesce("exact_id", "prod_id").alias("prod_id"),
                "match_tier",
            )
        )

    cleaned_df = lines_df.drop("prod_id").withColumn(
        "product_upc", non_blank("product_upc")
    )
    return resolve_distinct(cleaned_df, ["product_upc"], find_all_matches)


def count_matches(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Count each file's lines by best match tier, and its rows after matching."""
    return _count_by_tier(_match_distinct_barcodes(lines_df, products_df))


def summarize_matches(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the ``count_matches`` counts plus each file's unmatched barcodes, comma-separated."""
    matched_df = materialize(_match_distinct_barcodes(lines_df, products_df))
    counts_df = _count_by_tier(matched_df)
    unmatched_df = concat_sorted_items(
        matched_df.filter(F.isnull("match_tier")), FILE_KEY, "product_upc", ","
    )
    return counts_df.join(unmatched_df, FILE_KEY, "left").select(
        *counts_df.drop("strict_ok").columns,
        or_empty("listing").alias("unmatched_upcs"),
        "strict_ok",
    )


def find_unmatched_barcodes(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return one row per vendor and unmatched barcode, with a sample description."""
    barcode_counts_df = (
        lines_df.groupBy(
            *FILE_KEY, non_blank("product_upc").alias("product_upc"), "product"
        )
        .count()
        .dropna(subset="product_upc")
    )
    return (
        resolve_distinct(
            barcode_counts_df,
            ["product_upc"],
            lambda upcs_df: find_best_matches(upcs_df, products_df),
        )
        .filter(F.col("match_tier").isNull())
        .groupBy("vendor", "product_upc")
        .agg(
            F.sum("count").alias("n_lines"),
            F.count_distinct("file_id").alias("n_files"),
            F.min("file_id").alias("first_file_id"),
            F.min(non_blank("product")).alias("description"),
        )
    )


def rematch_unknown(
    staged_df: DataFrame, products_df: DataFrame, repaired_df: DataFrame | None = None
) -> DataFrame:
    """Count staged rows with an unknown product per file, week and barcode, and rematch them.

    ``repaired_df`` holds the matches from earlier calls. Rows have no id, so these are excluded by
    subtracting their counts.
    """
    group_keys = [*_STALE_KEY, "file_id", "week_ending"]
    unknown_df = (
        _with_stale_key(staged_df)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_rows"))
        .join(
            products_df.select(F.col("prod_id").alias("stale_id")),
            "stale_id",
            "left_anti",
        )
    )
    if repaired_df is not None:
        combined_df = unknown_df.unionByName(
            repaired_df.select(*group_keys, (-F.col("n_rows")).alias("n_rows"))
        )
        unknown_df = (
            combined_df.groupBy(*group_keys)
            .agg(F.sum("n_rows").alias("n_rows"))
            .filter("n_rows > 0")
        )
    pending_df = materialize(unknown_df).withColumn("product_upc", F.col("barcode"))
    return resolve_distinct(
        pending_df,
        ["product_upc"],
        lambda upcs_df: find_best_matches(upcs_df, products_df),
    )


def summarize_rematches(rematched_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``rematch_unknown`` to one row per barcode."""
    return rematched_df.groupBy(
        F.col("barcode").alias("product_upc"), "prod_id", "match_tier"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("file_id").alias("n_files"),
        F.min("week_ending").alias("first_week"),
        F.max("week_ending").alias("last_week"),
    )


def repair_products(
    staged_df: DataFrame, rematched_df: DataFrame, order_by: str = "prod_id"
) -> DataFrame:
    """Replace unknown product ids in the staged rows with the first match by ``order_by``."""
    first_match = F.min_by("prod_id", order_by).alias("found_id")
    matches_df = (
        rematched_df.dropna(subset="match_tier").groupBy(*_STALE_KEY).agg(first_match)
    )
    joined_df = join_null_safe(
        _with_stale_key(staged_df), matches_df, _STALE_KEY, "left"
    )
    return joined_df.withColumn("prod_id", F.coalesce("found_id", "prod_id")).select(
        *staged_df.columns
    )


def _match_distinct_barcodes(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    counts_df = lines_df.groupBy(
        *FILE_KEY, non_blank("product_upc").alias("product_upc")
    ).count()
    return resolve_distinct(
        counts_df,
        ["product_upc"],
        lambda upcs_df: find_best_matches(upcs_df, products_df),
    )


def _count_by_tier(matched_df: DataFrame) -> DataFrame:
    count, tier = F.col("count"), F.col("match_tier")
    return matched_df.groupBy(*FILE_KEY).agg(
        F.sum(count).alias("n_lines"),
        F.sum(count * F.col("n_matches")).alias("n_rows"),
        *(
            F.sum(F.when(tier == t, count).otherwise(0)).alias(f"n_tier{t}")
            for t in MATCH_TIERS
        ),
        F.sum(F.when(tier.isNull(), count).otherwise(0)).alias("n_unmatched"),
        F.bool_and(tier.isNotNull()).alias("strict_ok"),
    )


def _with_stale_key(staged_df: DataFrame) -> DataFrame:
    barcode = or_empty(stripped("product_upc"))
    return staged_df.withColumns({"stale_id": F.col("prod_id"), "barcode": barcode})
