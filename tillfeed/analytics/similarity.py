"""Fuzzy product matching by name. Names are deduplicated by word set before comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.analytics.word_sets import find_best_matches, find_similar_pairs
from tillfeed.functions.text import name_join_key, word_set
from tillfeed.operators.joins import join_aggregate
from tillfeed.parallel import run_concurrently, repartition_small_scan
from tillfeed.scratch import materialize

# Products sharing a name are salted into tiles of about this size to avoid skew when pairing them.
PRODUCTS_PER_TILE = 64


def match_similar_products(
    products: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all product pairs whose name similarity is at least ``threshold``."""
    tokenized = _with_word_sets(products, "prod_name")
    n_tiles = F.ceil(F.count("*") / PRODUCTS_PER_TILE).alias("n_tiles")
    word_sets = materialize(tokenized.groupBy("set_id", "words").agg(n_tiles))
    tile_counts = word_sets.select("set_id", "n_tiles")
    salted_products = tokenized.join(tile_counts, "set_id").select(
        "set_id", F.pmod(F.xxhash64("prod_id"), "n_tiles").alias("tile"), "prod_id"
    )

    def join_products(pairs: DataFrame, side: str) -> DataFrame:
        return (
            pairs.join(tile_counts.toDF(f"set_{side}", "n_tiles"), f"set_{side}")
            .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
            .join(
                salted_products.toDF(f"set_{side}", "tile", side),
                [f"set_{side}", "tile"],
            )
            .drop("n_tiles", "tile")
        )

    return (
        find_similar_pairs(repartition_small_scan(word_sets, "set_id"), threshold)
        .transform(join_products, "a")
        .repartition(products.sparkSession.sparkContext.defaultParallelism, "a")
        .transform(join_products, "b")
        .filter((F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b")))
        .select(F.least("a", "b"), F.greatest("a", "b"), "similarity")
        .toDF("prod_id_a", "prod_id_b", "similarity")
    )


def suggest_products(
    staged: DataFrame, products: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Suggest the product with the most similar name for each unmatched product description."""
    unmatched = (
        staged.groupBy("prod_id", "product")
        .count()
        .join(products, "prod_id", "left_anti")
        .groupBy(name_join_key("product").alias("description"))
        .agg(F.sum("count").alias("n_rows"))
        .dropna()
    )
    min_prod_id = F.min("prod_id").alias("set_id")
    product_sets = (
        _with_word_sets(products, "prod_name").groupBy("words").agg(min_prod_id)
    )
    descriptions, candidates = run_concurrently(
        staged.sparkSession,
        lambda: materialize(unmatched),
        lambda: materialize(product_sets),
    )
    queries = _with_word_sets(descriptions, "description")
    query_sets = repartition_small_scan(
        queries.select("set_id", "words"), "set_id"
    ).distinct()
    best_matches = find_best_matches(
        query_sets, repartition_small_scan(candidates, "set_id"), threshold
    )
    matched = join_aggregate(
        queries, best_matches.toDF("set_id", "prod_id", "similarity"), ["set_id"]
    )
    suggestions = matched.select("description", "prod_id", "similarity")
    return descriptions.join(suggestions, "description", "left")


def _with_word_sets(df: DataFrame, text_column: str) -> DataFrame:
    """Add the text's word set as ``words`` and its hash as ``set_id``, dropping empty sets."""
    tokenized = df.withColumn("words", word_set(text_column)).filter(
        F.size("words") > 0
    )
    return tokenized.withColumn(
        "set_id", F.unhex(F.sha2(F.array_join("words", " "), 256))
    )
