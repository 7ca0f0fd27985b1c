"""Discover competitor products in market panel feeds that are not yet in the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.attributes import (
    capitalize_flavour,
    normalize_strength,
    extract_pack_count,
    extract_pouch_count,
)
from tillfeed.functions.text import name_join_key, non_blank, stripped
from tillfeed.operators.joins import join_aggregate, hint_shuffle_join
from tillfeed.operators.keys import with_surrogate_ids
from tillfeed.schemas import FILE_KEY
from tillfeed.settings import SYNDICATED, Settings

_DESCRIPTION_COLUMNS = ("product", "brand", "flavor", "strength")


def find_new_products(
    lines_df: DataFrame,
    products_df: DataFrame,
    brands_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the first syndicated line and brand id of each barcode with no exact product match.

    Within a file, only a barcode's first line is considered, and it is dropped if it has the house
    brand. Unknown brands are kept with a null id. Duplicate brand names resolve to the highest id.
    """
    brand_ids_df = brands_df.groupBy(name_join_key("brand_name").alias("brand")).agg(
        F.max("brand_id").alias("brand_id")
    )
    is_competitor = F.col("brand_id").isNull() | (
        F.col("brand") != name_join_key(F.lit(settings.house_brand))
    )
    known_barcodes_df = products_df.select(stripped("upc").alias("upc")).distinct()
    unmatched_df = (
        lines_df.filter(F.col("vendor").isin(settings.vendors(SYNDICATED)))
        .withColumn("upc", stripped("product_upc"))
        .filter(F.col("upc") != "")
        .transform(
            join_aggregate, hint_shuffle_join(known_barcodes_df), ["upc"], "left_anti"
        )
    )
    candidates_df = (
        _first_row_per_key(
            unmatched_df, [*FILE_KEY, "upc"], ["line_no", *_DESCRIPTION_COLUMNS]
        )
        .withColumn("brand", name_join_key("brand"))
        .transform(join_aggregate, brand_ids_df, ["brand"], "left")
        .filter(is_competitor)
    )
    return _first_row_per_key(
        candidates_df,
        ["upc"],
        ["file_id", "line_no", "vendor", "brand_id", *_DESCRIPTION_COLUMNS],
    )


def build_product_rows(new_products_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add a new ``prod_id`` and the dimension's attributes to ``find_new_products`` rows."""
    return with_attributes(
        with_surrogate_ids(new_products_df, ["upc"], products_df, "prod_id")
    )


def with_attributes(new_products_df: DataFrame) -> DataFrame:
    return new_products_df.withColumns(
        {
            "prod_name": non_blank("product"),
            "flavour": capitalize_flavour("flavor"),
            "strength": normalize_strength("strength"),
            "pack_cnt": extract_pack_count("product"),
            "pouch_cnt": extract_pouch_count("product"),
        }
    )


def _first_row_per_key(
    df: DataFrame, keys: list[str], ordered_columns: list[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``ordered_columns``.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    first_row = F.min(F.struct(*ordered_columns)).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*")
