"""Aggregate each group's items into a sorted, human-readable string."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def concat_sorted_items(
    df: DataFrame, keys: Sequence[str], item_column: str, separator: str
) -> DataFrame:
    """Concatenate each group's non-null items in ascending order as ``listing``.

    Groups without such items are omitted. No task sorts a whole group: the final step only orders
    and concatenates a few presorted chunks. Nothing is truncated, so a listing must fit in a single
    value. Pass a materialized DataFrame, since it is read twice.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("first", "text")))
    listing = F.array_join(sorted_chunks["text"], separator).alias("listing")
    return (
        concat_sorted_ranges(df, keys, item_column, separator)
        .groupBy(*keys)
        .agg(listing)
    )


def concat_sorted_ranges(
    df: DataFrame, keys: Sequence[str], item_column: str, separator: str
) -> DataFrame:
    """Concatenate sorted items per group and range partition as ``text``; ``first`` is the min."""
    text = F.array_join(F.sort_array(F.collect_list(item_column)), separator)
    return (
        df.select(*keys, item_column)
        .dropna(subset=item_column)
        .repartitionByRange(*keys, item_column)
        .withColumn("_range", F.spark_partition_id())
        .groupBy(*keys, "_range")
        .agg(F.min(item_column).alias("first"), text.alias("text"))
        .drop("_range")
    )
