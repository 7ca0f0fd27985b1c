"""Entity resolution: cluster duplicate rows in the product and location dimensions."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.barcodes import as_whole_number, strip_check_digit
from tillfeed.functions.text import name_join_key, non_blank
from tillfeed.operators.joins import join_aggregate
from tillfeed.schemas import MARKET_TYPE
from tillfeed.scratch import materialize


def product_clusters(products: DataFrame) -> DataFrame:
    """Cluster products by name or by barcode, with or without its check digit."""
    code = F.col("code")
    keys = F.array(
        _blocking_key("name", name_join_key("prod_name")),
        _blocking_key("code", code),
        _blocking_key("code", strip_check_digit(code), is_own=False),
    )
    with_code = products.withColumn("code", as_whole_number(non_blank("upc")))
    return _cluster_by_keys(with_code, "prod_id", keys)


def location_clusters(locations: DataFrame) -> DataFrame:
    """Cluster same-named locations that share a store code or address and city, or are markets."""
    name = name_join_key("loc_name")
    keys = F.array(
        _blocking_key("code", name, name_join_key("store_code")),
        _blocking_key(
            "address", name, name_join_key("address"), F.col("city_id").cast("string")
        ),
        _blocking_key("market", F.when(F.col("loc_type") == MARKET_TYPE, name)),
    )
    return _cluster_by_keys(locations, "loc_id", keys)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the edges ``(a, b)`` a ``label`` unique to its connected component.

    Uses randomized contraction: each iteration merges every node into the minimum of itself and its
    neighbours under a new hash ordering. This shrinks any graph, including long chains, by an
    expected constant fraction per iteration (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The first iteration orders by id, so any star centred on its lowest
    id collapses immediately.
    """
    label_maps = []
    edges = materialize(edges)
    for iteration in count():
        symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
        node, neighbour = (
            F.struct(
                (
                    F.xxhash64(name, F.lit(iteration)) if iteration else F.col(name)
                ).alias("order"),
                F.col(name).alias("id"),
            )
            for name in symmetric_edges.columns
        )
        representative = F.min(F.least(node, neighbour)).id.alias("label")
        label_maps.append(
            materialize(symmetric_edges.groupBy("node").agg(representative))
        )
        edges = materialize(_contract_edges(edges, label_maps[-1]))
        if edges.isEmpty():
            break
    labels = label_maps.pop()
    for previous_labels in reversed(label_maps):
        joined = previous_labels.join(labels.toDF("label", "later"), "label", "left")
        labels = joined.select("node", F.coalesce("later", "label").alias("label"))
    return labels


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    return (
        edges.join(labels.toDF("a", "x"), "a")
        .join(labels.toDF("b", "y"), "b")
        .filter(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def _blocking_key(kind: str, *parts: Column, is_own: bool = True) -> Column:
    """Build a blocking key. Rows that share it are linked if at least one has ``is_own`` set."""
    return F.struct(
        F.array(F.lit(kind), *parts).alias("key"), F.lit(is_own).alias("is_own")
    )


def _cluster_by_keys(df: DataFrame, id_column: str, keys: Column) -> DataFrame:
    """Cluster rows by shared keys, linking each to one hub row per key to avoid quadratic pairs."""
    keyed_ids = df.select(F.col(id_column).alias("b"), F.inline(keys)).filter(
        F.forall("key", lambda part: part.isNotNull())
    )
    hubs = keyed_ids.filter("is_own").groupBy("key").agg(F.min("b").alias("a"))
    edges = (
        join_aggregate(keyed_ids, hubs, ["key"])
        .filter(F.col("a") != F.col("b"))
        .select("a", "b")
    )
    labels = connected_components(edges)
    clusters = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    members = join_aggregate(labels, clusters, ["label"]).withColumnRenamed(
        "node", id_column
    )
    return df.join(members, id_column, "left").select(
        id_column,
        F.coalesce("lowest", id_column).alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
