"""Merge duplicate dimension rows and remap fact foreign keys to the surviving row."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.analytics.duplicates import location_clusters, product_clusters
from tillfeed.functions.text import non_blank
from tillfeed.operators.joins import join_aggregate
from tillfeed.scratch import materialize

MEASURE_COLUMNS = ("trans_qty", "total_sales")


class DimensionSpec(NamedTuple):
    kind: str
    id_column: str
    name_column: str
    code_column: str
    clusters: Callable[[DataFrame], DataFrame]


PRODUCT_DIMENSION = DimensionSpec(
    "product", "prod_id", "prod_name", "upc", product_clusters
)
LOCATION_DIMENSION = DimensionSpec(
    "location", "loc_id", "loc_name", "store_code", location_clusters
)


def kept_ids(rows: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Map each ``old_id`` to ``kept_id``, the highest (most recent) id in its cluster."""
    members = materialize(
        dimension.clusters(rows).withColumnRenamed(dimension.id_column, "old_id")
    )
    survivors = members.groupBy("cluster_id").agg(F.max("old_id").alias("kept_id"))
    kind = F.lit(dimension.kind).alias("kind")
    return join_aggregate(members, survivors, ["cluster_id"]).select(
        kind, "old_id", "kept_id"
    )


def remap_to_surviving_ids(
    rows: DataFrame, ids: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Remap one dimension's ids, keeping every row. Null and unmapped ids are left unchanged.

    Only ids that change are joined, so the mapping side of the join is usually small.
    """
    id_column = dimension.id_column
    changed_ids = ids.filter(
        (F.col("kind") == dimension.kind) & (F.col("old_id") != F.col("kept_id"))
    )
    changed_ids = materialize(
        changed_ids.select(F.col("old_id").alias(id_column), "kept_id")
    )
    remapped = rows.join(changed_ids, id_column, "left").withColumn(
        id_column, F.coalesce("kept_id", id_column)
    )
    return remapped.select(*rows.columns)


def merged_rows(rows: DataFrame, ids: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Return one row per surviving id, with each column's latest non-blank value, unmodified."""

    def latest_non_blank(name: str, dtype: str) -> Column:
        value = non_blank(name) if dtype == "string" else F.col(name)
        return F.max_by(name, F.when(value.isNotNull(), F.col("old_id"))).alias(name)

    id_column = dimension.id_column
    members = remap_to_surviving_ids(
        rows.withColumn("old_id", F.col(id_column)), ids, dimension
    )
    return members.groupBy(id_column).agg(
        *(latest_non_blank(*field) for field in rows.drop(id_column).dtypes)
    )


def summarize_merges(
    facts: DataFrame, ids: DataFrame, merged_dims: dict[DimensionSpec, DataFrame]
) -> DataFrame:
    """Return each merged row's member count and the totals of the ``facts`` remapped to it."""
    foreign_keys = F.create_map(
        *(part for d in merged_dims for part in (F.lit(d.kind), d.id_column))
    )
    sums = [F.sum(name).alias(name) for name in MEASURE_COLUMNS]
    totals_by_id = (
        facts.select(F.explode(foreign_keys).alias("kind", "old_id"), *MEASURE_COLUMNS)
        .groupBy("kind", "old_id")
        .agg(F.count("*").alias("n"), *sums)
    )
    fact_count = F.coalesce("n", F.lit(0))
    is_remapped = F.col("old_id") != F.col("kept_id")
    totals = (
        ids.join(totals_by_id, ["kind", "old_id"], "left")
        .groupBy("kind", "kept_id")
        .agg(
            F.count("*").alias("n_members"),
            F.sum(fact_count).alias("n_facts"),
            F.sum(F.when(is_remapped, fact_count).otherwise(0)).alias("n_moved"),
            *sums,
        )
    )
    name_dfs = (
        df.select(F.lit(d.kind), d.id_column, d.name_column, d.code_column)
        for d, df in merged_dims.items()
    )
    names = reduce(DataFrame.union, name_dfs).toDF("kind", "kept_id", "name", "code")
    return names.join(totals, ["kind", "kept_id"])
