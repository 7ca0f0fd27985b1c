"""Exact Jaccard similarity joins on word sets.

Most words in a product name, such as its flavour and strength, are common across the catalogue, so
blocking on single words would compare nearly all pairs. Short sets are instead joined on whole
subsets, which match only when the sets are actually similar. Long sets have too many subsets, so
they use prefix filtering on combinations of their rarest words: similar sets must share several
prefix words (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

Input DataFrames have a unique ``set_id`` and ``words``, a sorted, deduplicated array. Results have
the columns ``set_a``, ``set_b`` and ``similarity``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from fractions import Fraction
from itertools import combinations
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.constants import typed_literal
from tillfeed.operators.joins import join_aggregate
from tillfeed.scratch import materialize

# Sets of up to this many words count as short.
MAX_SHORT_SET_SIZE = 9
# A long set's join keys combine as many words as this limit allows, and always at least one.
MAX_KEYS_PER_SET = 256
# Skewed join keys are salted into tiles of this size, so no single task gets all of a key's pairs.
SETS_PER_TILE = 64
_MAX_KEY_WORDS = 6


def find_similar_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all unordered pairs with similarity of at least ``threshold``, including self-pairs.

    The required overlap depends on the sizes of both sets, so both are part of the join key.
    """

    def get_overlaps(size: int) -> Iterable[tuple[int, int]]:
        for partner_size in range(1, MAX_SHORT_SET_SIZE + 1):
            min_overlap = ceil((size + partner_size) * threshold / (1 + threshold))
            if min_overlap <= min(size, partner_size):
                yield min_overlap, partner_size

    subsets_df = _explode_subsets(sets_df, get_overlaps)
    size = F.col("size")
    partner_size = F.col("partner_size")
    sizes = F.sort_array(F.array(size, partner_size)).alias("sizes")
    smaller_df = subsets_df.filter(size <= partner_size).select(
        "subset", sizes, *_aliased_set_columns("a")
    )
    larger_df = subsets_df.filter(size >= partner_size).select(
        "subset", sizes, *_aliased_set_columns("b")
    )
    return (
        smaller_df.join(larger_df, ["subset", "sizes"])
        .select("set_a", "set_b", _jaccard_similarity())
        .unionByName(_match_long_sets(sets_df, sets_df, threshold))
        .select(F.least("set_a", "set_b"), F.greatest("set_a", "set_b"), "similarity")
        .toDF("set_a", "set_b", "similarity")
        .distinct()
    )


def find_best_matches(
    left_df: DataFrame, right_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the most similar right set for each left set, if it meets ``threshold``.

    Ties are broken by lowest ID. Among the right sets containing a given subset of a left set, only
    the smallest can be the best match. Keeping one per subset avoids enumerating short-set pairs.
    """

    def get_overlaps(size: int) -> Iterable[tuple[int, None]]:
        return ((overlap, None) for overlap in range(ceil(size * threshold), size + 1))

    smallest_set = F.min(F.struct("size", "set_id")).alias("partner")
    partners_df = (
        _explode_subsets(right_df, get_overlaps).groupBy("subset").agg(smallest_set)
    )
    similarity = _jaccard_from_sizes(
        F.col("shared"), F.col("size"), F.col("partner.size")
    )
    best_match = F.min(F.struct((-F.col("similarity")).alias("distance"), "set_b"))
    return (
        join_aggregate(_explode_subsets(left_df, get_overlaps), partners_df, ["subset"])
        .filter(similarity >= float(threshold))
        .select("set_id", F.col("partner.set_id"), similarity)
        .toDF("set_a", "set_b", "similarity")
        .unionByName(_match_long_sets(left_df, right_df, threshold))
        .groupBy("set_a")
        .agg(best_match.set_b.alias("set_b"), F.max("similarity").alias("similarity"))
    )


def _explode_subsets(
    sets_df: DataFrame, get_overlaps: Callable[[int], Iterable[tuple[int, int | None]]]
) -> DataFrame:
    """Explode each short set into its subsets of ``shared`` words.

    ``get_overlaps`` maps a set size to the ``(shared, partner_size)`` pairs to generate.
    """
    subset_specs = [
        [
            {
                "mask": sum(1 << i for i in indices),
                "shared": overlap,
                "partner_size": partner_size,
            }
            for overlap, partner_size in get_overlaps(size)
            for indices in combinations(range(size), overlap)
        ]
        for size in range(1, MAX_SHORT_SET_SIZE + 1)
    ]
    specs_by_size = typed_literal(
        subset_specs, "array<array<struct<mask:int,shared:int,partner_size:int>>>"
    )
    mask = F.col("mask")
    subset_words = (
        F.when(mask.bitwiseAND(1 << i) != 0, F.get("words", i))
        for i in range(MAX_SHORT_SET_SIZE)
    )
    return (
        sets_df.withColumn("size", F.size("words"))
        .select("*", F.inline(F.get(specs_by_size, F.col("size") - 1)))
        .withColumn("subset", F.unhex(F.md5(F.concat_ws(" ", *subset_words))))
    )


def _match_long_sets(
    left_df: DataFrame, right_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the similar pairs in which at least one set is long."""
    return (
        generate_long_set_candidates(left_df, right_df, threshold)
        .distinct()
        .join(left_df.select(*_aliased_set_columns("a")), "set_a")
        .join(right_df.select(*_aliased_set_columns("b")), "set_b")
        .select("set_a", "set_b", _jaccard_similarity())
        .filter(F.col("similarity") >= float(threshold))
    )


def generate_long_set_candidates(
    left_df: DataFrame, right_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate ``(set_a, set_b)`` pairs, with one row per shared join key.

    The two sets must have compatible sizes, and at least one must be long.
    """
    size = F.col("size")
    keyed_df = _sort_words_by_frequency(left_df, right_df, threshold).withColumn(
        "is_long", size > MAX_SHORT_SET_SIZE
    )
    keyed_df = keyed_df.withColumn("key", F.explode(_keys(threshold)))
    index_df = keyed_df.dropna(subset="set_b").select(
        "set_b", "key", "is_long", size.alias("size_b")
    )
    # Long sets probe both short and long sets; short sets probe only long ones.
    partner_is_long = F.explode(
        F.when(F.col("is_long"), F.lit([False, True])).otherwise(F.lit([True]))
    )
    probes_df = keyed_df.dropna(subset="set_a").select(
        "set_a", "key", partner_is_long.alias("is_long"), size
    )

    join_keys = ["key", "is_long"]
    tile_counts_df = index_df.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / SETS_PER_TILE).alias("n_tiles")
    )
    skewed_keys_df = materialize(tile_counts_df.filter("n_tiles > 1"))
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    salted_df = index_df.join(skewed_keys_df, join_keys, "left").withColumn(
        "tile", F.pmod(F.xxhash64("set_b"), n_tiles)
    )
    return (
        probes_df.join(skewed_keys_df, join_keys, "left")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .join(salted_df.hint("merge"), [*join_keys, "tile"])
        .filter(
            F.least(size, "size_b") / F.greatest(size, "size_b") >= float(threshold)
        )
        .select("set_a", "set_b")
    )


def _sort_words_by_frequency(
    left_df: DataFrame, right_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the sets that could match a long set, with ``words`` hashed and sorted rarest first."""
    postings_df = (
        left_df.select(F.col("set_id").alias("set_a"), "words")
        .unionByName(right_df.select(F.col("set_id").alias("set_b"), "words"), True)
        .withColumn("size", F.size("words"))
        .filter(F.col("size") >= ceil((MAX_SHORT_SET_SIZE + 1) * threshold))
        .select("set_a", "set_b", "size", F.explode("words").alias("word"))
    )
    ranked_words = F.sort_array(
        F.collect_list(F.struct("count", F.xxhash64("word").alias("word")))
    )
    return materialize(
        join_aggregate(postings_df, postings_df.groupBy("word").count(), ["word"])
        .groupBy("set_a", "set_b", "size")
        .agg(ranked_words.word.alias("words"))
    )


def _keys(threshold: Fraction) -> Column:
    """Build a set's prefix-filter join keys. The larger set of a pair determines the words per key.

    At most ``max_unmatched`` of a set's words are missing from a similar set. The n-th shared word
    is therefore among its first ``max_unmatched + n``, and at least one combination within these
    bounds is also a key of the other set. Short sets only need keys for matching long sets, which
    allows far fewer unmatched words.
    """
    size, words = F.col("size"), F.col("words")

    def scale_and_ceil(count: Column, ratio: Fraction) -> Column:
        return F.ceil(count * ratio.numerator / ratio.denominator).cast("int")

    min_long_overlap = scale_and_ceil(
        size + MAX_SHORT_SET_SIZE + 1, threshold / (1 + threshold)
    )
    max_unmatched = size - F.when(
        size <= MAX_SHORT_SET_SIZE, min_long_overlap
    ).otherwise(scale_and_ceil(size, threshold))
    max_partner_size = F.floor(size * threshold.denominator / threshold.numerator)

    def get_key_length(larger_size: Column) -> Column:
        size_checks = (
            larger_size <= _max_set_size(n, threshold)
            for n in range(2, _MAX_KEY_WORDS + 1)
        )
        min_overlap = scale_and_ceil(larger_size, threshold)
        return F.least(
            1 + sum(check.cast("int") for check in size_checks), min_overlap
        ).cast("int")

    def build_keys(key_length: Column) -> Column:
        def extend_prefix(prefix: Column, step: Column) -> Column:
            positions = F.sequence(
                prefix.at + 1, F.least(max_unmatched, size - key_length) + step
            )
            return F.transform(
                positions,
                lambda pos: _key_struct(pos, F.xxhash64(prefix.key, words[pos])),
            )

        def extend_prefixes(prefixes: Column, step: Column) -> Column:
            return F.flatten(
                F.transform(prefixes, lambda prefix: extend_prefix(prefix, step))
            )

        initial = F.array(_key_struct(F.lit(-1), F.xxhash64(key_length)))
        return F.aggregate(
            F.sequence(F.lit(0), key_length - 1), initial, extend_prefixes
        ).key

    partner_sizes = F.sequence(
        F.greatest(size, F.lit(MAX_SHORT_SET_SIZE + 1)), max_partner_size
    )
    return F.flatten(
        F.transform(
            F.array_distinct(F.transform(partner_sizes, get_key_length)), build_keys
        )
    )


def _key_struct(position: Column, key: Column) -> Column:
    return F.struct(position.alias("at"), key.alias("key"))


def _max_set_size(key_length: int, threshold: Fraction) -> int:
    """Return the largest set size with at most ``MAX_KEYS_PER_SET`` keys of ``key_length`` words."""
    max_unmatched = max(
        n
        for n in range(MAX_KEYS_PER_SET)
        if comb(n + key_length, n) <= MAX_KEYS_PER_SET
    )
    return (
        ceil((max_unmatched + 1) / (1 - threshold)) - 1 if threshold < 1 else 2**31 - 1
    )


def _aliased_set_columns(side: str) -> list[Column]:
    return [F.col("set_id").alias(f"set_{side}"), F.col("words").alias(f"words_{side}")]


def _jaccard_from_sizes(overlap: Column, size: Column, other_size: Column) -> Column:
    return overlap / (size + other_size - overlap)


def _jaccard_similarity() -> Column:
    overlap = F.size(F.array_intersect("words_a", "words_b"))
    return _jaccard_from_sizes(overlap, F.size("words_a"), F.size("words_b")).alias(
        "similarity"
    )
