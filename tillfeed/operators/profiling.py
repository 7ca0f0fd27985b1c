"""Profile the raw columns of feed files by their values, regardless of header names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.dates import parse_feed_date
from tillfeed.functions.measures import parse_number
from tillfeed.functions.text import or_empty, stripped, normalize_name
from tillfeed.operators.headers import with_header
from tillfeed.operators.joins import resolve_distinct
from tillfeed.operators.matching import find_best_matches
from tillfeed.scratch import materialize_all

_COLUMN_KEY = ["vendor", "header"]
_VALUE_TYPES = ("numbers", "dates", "barcodes", "cities")


def profile_columns(
    block_batches: Iterable[DataFrame], products_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Count files, values and the values of each detected type, per vendor and header."""
    header = or_empty(F.get("header", "col_idx"))
    value = stripped("cell")
    counts_df = materialize_all(
        with_header(blocks_df)
        .select("file_id", "vendor", "header_idx", "header", F.inline("rows"))
        .filter(F.col("row_idx") > F.col("header_idx"))
        .select(
            "file_id",
            "vendor",
            "header",
            F.posexplode("cells").alias("col_idx", "cell"),
        )
        .filter(value != "")
        .groupBy("file_id", "vendor", header.alias("header"), value.alias("value"))
        .count()
        for blocks_df in block_batches
    )
    value_counts_df = counts_df.groupBy(*_COLUMN_KEY, "value").agg(
        F.sum("count").alias("count")
    )
    count = F.col("count")
    totals_df = (
        resolve_distinct(
            value_counts_df,
            ["value"],
            lambda distinct_df: _detect_value_types(
                distinct_df, products_df, cities_df
            ),
        )
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum(count).alias("n_values"),
            F.count("*").alias("n_distinct"),
            *(
                F.sum(F.nvl2(value_type, count, F.lit(0))).alias(f"n_{value_type}")
                for value_type in _VALUE_TYPES
            ),
        )
    )
    file_counts_df = counts_df.groupBy(*_COLUMN_KEY).agg(
        F.count_distinct("file_id").alias("n_files")
    )
    return file_counts_df.join(totals_df, _COLUMN_KEY)


def _detect_value_types(
    values_df: DataFrame, products_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Add one column per value type, null unless the distinct ``value`` matches that type."""
    value = F.col("value")
    city_names_df = cities_df.select(
        normalize_name("city_name").alias("city")
    ).distinct()
    matched_df = find_best_matches(
        values_df.withColumn("product_upc", value), products_df
    )
    parsed_df = matched_df.join(
        city_names_df, F.upper(value) == F.col("city"), "left"
    ).select(value, parse_number(value), parse_feed_date(value), "match_tier", "city")
    return parsed_df.toDF("value", *_VALUE_TYPES)
