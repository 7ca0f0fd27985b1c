"""Store segmentation by sales mix across product strengths."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillfeed.analytics.scope import (
    SERIES_KEY,
    filter_by_location_type,
    filter_positive_quantities,
)
from tillfeed.functions.measures import sum_quantity
from tillfeed.functions.text import name_join_key
from tillfeed.operators.keys import with_sequential_ids
from tillfeed.schemas import STORE_TYPE
from tillfeed.scratch import materialize

_VECTOR_SCHEMA = StructType([StructField("vector", VectorUDT())])


def cluster_stores(
    facts: DataFrame,
    locations: DataFrame,
    products: DataFrame,
    max_segments: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Return each store's k-means ``segment`` and its ``distance`` from the segment centroid."""
    strengths = products.select(
        "prod_id", name_join_key("strength").alias("name")
    ).dropna()
    strength_names = strengths.select("name").distinct()
    existing_ids = products.sparkSession.range(0).toDF("strength")
    strength_ids = with_sequential_ids(
        strength_names, ["name"], existing_ids, "strength"
    )
    mixes = _compute_strength_mixes(
        facts, locations, strengths.join(strength_ids, "name")
    )
    points = materialize(
        mixes.withColumn("point", _sparse_vector_json(strength_ids.count()))
    )
    n_segments = points.select("point").distinct().limit(max_segments).count()
    if n_segments > 1:
        vectors = points.withColumn(
            "features", F.from_json("point", _VECTOR_SCHEMA).vector
        )
        model = KMeans(predictionCol="segment", k=n_segments, seed=seed).fit(vectors)
        assignments = _fill_empty_segments(model.transform(vectors), n_segments)
    else:
        assignments = points.withColumn("segment", F.lit(0))
    return _with_centroid_distance(assignments)


def _compute_strength_mixes(
    facts: DataFrame, locations: DataFrame, strengths: DataFrame
) -> DataFrame:
    """Compute each store's total units and ``mix``, a sorted array of ``(strength, share)``."""
    units = sum_quantity().alias("trans_qty")

    def to_share(entry: Column) -> Column:
        # Scale to whole hundredths so stores with the same proportions get identical shares.
        total = (F.col("trans_qty") * 100).cast("double")
        fraction = (entry.trans_qty * 100).cast("double") / total
        return F.struct(entry.strength.alias("strength"), fraction.alias("share"))

    return (
        filter_by_location_type(
            filter_positive_quantities(facts).groupBy(*SERIES_KEY).agg(units),
            locations,
            STORE_TYPE,
        )
        .join(strengths, "prod_id")
        .groupBy("loc_id", "strength")
        .agg(units)
        .groupBy("loc_id")
        .agg(F.collect_list(F.struct("strength", "trans_qty")).alias("mix"), units)
        .withColumn("mix", F.transform(F.sort_array("mix"), to_share))
    )


def _sparse_vector_json(n_strengths: int) -> Column:
    """Serialize ``mix`` as a JSON sparse vector indexed by strength ID."""
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(n_strengths + 1).alias("size"),
        F.col("mix.strength").alias("indices"),
        F.col("mix.share").alias("values"),
    )
    return F.to_json(F.struct(vector.alias("vector")))


def _fill_empty_segments(assignments: DataFrame, n_segments: int) -> DataFrame:
    """Fill each segment k-means left empty with a point from one with several distinct points."""
    while True:
        bounds = (
            assignments.groupBy("segment").agg(F.min("point"), F.max("point")).collect()
        )
        empty_segments = set(range(n_segments)) - {segment for segment, _, _ in bounds}
        if not empty_segments:
            return assignments
        point_to_move = max(
            max_point for _, min_point, max_point in bounds if min_point != max_point
        )
        new_segment = F.when(
            F.col("point") == F.lit(point_to_move), min(empty_segments)
        ).otherwise(F.col("segment"))
        assignments = assignments.withColumn("segment", new_segment)


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Compute exact centroid distances, using the centroid norm to account for unsold strengths."""
    share, mean = F.col("share"), F.col("mean")
    shares = assignments.select("loc_id", "trans_qty", "segment", F.inline("mix"))
    centroids = materialize(
        shares.groupBy("segment", "strength")
        .agg(F.sum(share).alias("share"))
        .join(assignments.groupBy("segment").count(), "segment")
        .select("segment", "strength", (share / F.col("count")).alias("mean"))
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean**2).alias("length"), F.count("*").alias("n_strengths")
    )
    unsold_contribution = F.when(
        F.col("n_sold") < F.col("n_strengths"),
        F.abs(F.col("length") - F.col("covered")),
    ).otherwise(0.0)
    return (
        shares.join(centroids, ["segment", "strength"])
        .groupBy("loc_id", "trans_qty", "segment")
        .agg(
            F.sum((share - mean) ** 2).alias("gap"),
            F.sum(mean**2).alias("covered"),
            F.count("*").alias("n_sold"),
        )
        .join(squared_norms, "segment")
        .select(
            "loc_id",
            "trans_qty",
            "segment",
            F.sqrt(F.col("gap") + unsold_contribution).alias("distance"),
        )
    )
