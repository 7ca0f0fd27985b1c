"""Cluster near-duplicate documents with ProbMinHash signatures, LSH banding and exact verification.

Identical texts collapse into one node, and nodes that share a band form a bucket. Each node is
first compared only with its bucket's pivot (the lowest node), which resolves a group of duplicates
in linear time. Oversized buckets get additional pivots for as long as that reduces the remaining
work enough. Buckets that stay oversized, such as pages built from a common template, are rebucketed
by prefix filtering: any two similar texts share one of their rarest shingles. If a bucket still
contains several groups, they are compared with each other in tiles of bounded size. As a result,
every edge within a bucket is accounted for, no bucket is truncated, and the full list of candidate
pairs is never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.llm.arrays import (
    matrix_to_list_array,
    iter_batch_slices,
    expand_run_indices,
)
from tillfeed.llm.components import find_component_roots
from tillfeed.llm.corpus import (
    join_results,
    digest,
    document_rank,
    apply_session_defaults,
    get_shuffle_partitions,
    temp_column_name,
    stored,
    text_or_empty,
)
from tillfeed.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
    compute_weighted_shingles,
)
from tillfeed.scratch import materialize_with_cleanup

# Per-row overhead added to each text's size, which bounds the number of texts in a tile.
_ROW_BYTES = 1 << 10
_ROUNDING = 1e-9
# A bucket is oversized if it has more than this many blocks outside its largest group.
_CROWDED_BLOCKS = 4
_FINEST_SPLIT = 16


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a 1 in 20,000 chance of sharing no band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    # Approximate bytes of text on each side of a tile. Does not affect results.
    block_bytes: int = 2 << 20


def with_duplicate_classes(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Add ``class_id``, the lowest ``doc_id`` in a document's duplicate class, and ``class_size``.

    Two documents are connected if the probability Jaccard similarity of their weighted shingles
    meets the threshold, and classes are the connected components. Null and blank texts form one
    class. Texts shorter than a shingle match only texts with the same words. Duplicate rows share a
    class and count toward its size. ``class_id`` is null only if every id in the class is null.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {"class_id": match["first"]["doc_id"], "class_size": match["class_size"]}

    return join_results(
        docs,
        [digest(text_or_empty()).alias("digest")],
        _find_duplicate_classes(docs, settings),
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep only the row with the lowest id in each class found by ``with_duplicate_classes``.

    Ties are broken by the text's digest, and then by the content of the other columns.
    """
    canonical_df = stored(
        _find_duplicate_classes(docs, settings)
        .filter("digest = first.digest")
        .select("first.*")
    )
    join_keys = [document_rank().alias("rank"), digest(text_or_empty()).alias("digest")]
    match_col = temp_column_name()
    order_col = temp_column_name()
    joined_df = join_results(
        docs, join_keys, canonical_df, lambda match: {match_col: match["digest"]}
    )
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    return (
        joined_df.filter(F.col(match_col).isNotNull())
        .withColumn(order_col, tiebreaker)
        .withColumn(
            order_col,
            F.row_number().over(Window.partitionBy(match_col).orderBy(order_col)),
        )
        .filter(F.col(order_col) == 1)
        .drop(match_col, order_col)
    )


def _find_duplicate_classes(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return the ``first`` document of the class and the ``class_size`` per text ``digest``."""
    text = text_or_empty()
    texts_df = apply_session_defaults(docs).select(
        document_rank().alias("rank"),
        digest(text).alias("digest"),
        "doc_id",
        text.alias("text"),
    )
    nodes = stored(
        texts_df.withColumn("keys", _band_keys_column(F.col("text"), settings))
        .groupBy("digest", "keys", (F.octet_length("text") + _ROW_BYTES).alias("bytes"))
        .agg(
            F.min(F.struct("rank", "digest", "doc_id")).alias("first"),
            F.count("*").alias("rows"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    roots_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_cluster_roots(nodes, texts_df, settings)
    )
    labeled_df = nodes.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    agg_exprs = [F.min("first").alias("first"), F.sum("rows").alias("class_size")]
    classes_df = stored(labeled_df.groupBy("root").agg(*agg_exprs))
    return stored(
        labeled_df.select("digest", "root").join(classes_df, "root").drop("root")
    )


def _find_cluster_roots(
    nodes: DataFrame, texts_df: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the component ``root`` of each connected node.

    This materializes the texts of all nodes that share a bucket.
    """
    members_df = _explode_bucket_members(nodes)
    candidates_df = nodes.join(members_df.select("node").distinct(), "node").select(
        "node", "first.*"
    )
    node_texts_df = texts_df.join(candidates_df, ["rank", "digest"]).dropDuplicates(
        ["rank", "digest"]
    )
    return find_component_roots(
        _find_similarity_edges(
            members_df, stored(node_texts_df.select("node", "text")), settings
        )
    )


def _band_keys_column(text: Column, settings: NearDedupSettings) -> Column:
    @F.arrow_udf("array<long>")
    def band_keys_udf(texts: pa.Array) -> pa.Array:
        signature_size = settings.bands * settings.band_rows
        shingle_batches = (
            compute_weighted_shingles(texts[row_slice], settings.shingle_words)
            for row_slice in iter_batch_slices(texts)
        )
        signatures = np.concatenate(
            [
                compute_signatures(shingles, signature_size)
                for shingles in shingle_batches
            ]
        )
        return matrix_to_list_array(compute_band_keys(signatures, settings.bands))

    return band_keys_udf(text)


def _explode_bucket_members(nodes: DataFrame) -> DataFrame:
    return _deduplicate_buckets(
        nodes.select("node", "bytes", F.explode("keys").alias("bucket"))
    )


def _deduplicate_buckets(entries_df: DataFrame) -> DataFrame:
    """Return the members of each ``bucket`` with two or more nodes, with the lowest as ``pivot``.

    If several buckets have identical members, only one is kept.
    """
    buckets = (
        entries_df.groupBy("bucket")
        .agg(
            F.min("node").alias("pivot"),
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
        )
        .filter(F.col("size") > 1)
        .groupBy("pivot", "size", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    return stored(entries_df.join(stored(buckets.select("bucket", "pivot")), "bucket"))


def _find_similarity_edges(
    members_df: DataFrame, node_texts_df: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return enough (``node``, ``pivot``) edges to connect all similar nodes in each bucket."""
    edges_df = _find_pivot_edges(members_df, node_texts_df, settings)
    oversized_bytes = math.inf
    unresolved_bytes = F.col("total") - F.col("largest.bytes")
    for iteration in count():
        grouped = _with_group_ids(members_df, edges_df)
        buckets = _find_unresolved_buckets(grouped)
        oversized_df = buckets.filter(
            unresolved_bytes > _CROWDED_BLOCKS * settings.block_bytes
        )
        prev_oversized_bytes = oversized_bytes
        oversized_bytes = oversized_df.agg(F.sum(unresolved_bytes)).first()[0]
        if not oversized_bytes or oversized_bytes > 0.8 * prev_oversized_bytes:
            break
        oversized_members_df = grouped.join(oversized_df.select("bucket"), "bucket")
        random_pivot = F.min(
            F.struct(F.xxhash64("bucket", "node", F.lit(iteration)), "node", "group")
        )
        pivots_df = stored(
            oversized_members_df.groupBy("bucket").agg(random_pivot.alias("drawn"))
        )
        cross_group_df = oversized_members_df.join(pivots_df, "bucket").filter(
            F.col("group") != F.col("drawn.group")
        )
        pairs_df = cross_group_df.withColumn("pivot", F.col("drawn.node"))
        edges_df = edges_df.union(_find_pivot_edges(pairs_df, node_texts_df, settings))
        edges_df = find_component_roots(edges_df).toDF("node", "pivot")
    if oversized_bytes:
        grouped = _apply_prefix_filter(
            grouped, oversized_df.select("bucket"), node_texts_df, settings
        )
        buckets = _find_unresolved_buckets(grouped)
    return edges_df.union(_find_tile_edges(grouped, buckets, node_texts_df, settings))


def _with_group_ids(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the non-pivot members, each with the ``group`` implied by the edges found so far."""
    node_groups_df = edges_df.groupBy("node").agg(F.min("pivot").alias("group"))
    grouped = members_df.filter("node != pivot").join(node_groups_df, "node", "left")
    return stored(grouped.withColumn("group", F.coalesce("group", "node")))


def _find_unresolved_buckets(grouped: DataFrame) -> DataFrame:
    """Return the buckets that contain more than one group."""
    return stored(
        grouped.groupBy("bucket", "group")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("bytes", "group")).alias("largest"),
            F.sum("bytes").alias("total"),
        )
        .filter("total > largest.bytes")
    )


def _apply_prefix_filter(
    grouped: DataFrame,
    oversized_df: DataFrame,
    node_texts_df: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    """Rebucket the members of oversized buckets by rare shingles, unless that costs more.

    A text left without a bucket cannot be similar to any text in another group.
    """
    oversized_members_df = grouped.join(oversized_df, "bucket")
    nodes = stored(oversized_members_df.select("node", "group", "bytes").distinct())
    prefixes_df = _compute_prefix_shingles(
        stored(nodes.join(node_texts_df, "node")), settings
    )
    max_weights_df = stored(
        prefixes_df.groupBy("bucket").agg(F.max("left").alias("highest"))
    )
    is_candidate = _may_meet_threshold(F.col("left"), F.col("highest"), settings)
    entries_df = (
        prefixes_df.join(max_weights_df, "bucket")
        .filter(is_candidate)
        .select("bucket", "node")
    )
    by_shingle_df = _deduplicate_buckets(stored(entries_df.join(nodes, "node")))
    by_band_df = oversized_members_df.join(by_shingle_df, "node", "left_semi")
    cheaper_df = min(by_shingle_df, by_band_df, key=_estimate_comparison_cost)
    return stored(
        cheaper_df.unionByName(grouped.join(oversized_df, "bucket", "left_anti"))
    )


def _estimate_comparison_cost(grouped: DataFrame) -> float:
    """Estimate tile comparison cost as the product of both sides' bytes, summed over buckets."""
    total_bytes = F.col("total").cast("double")
    cost = F.sum(total_bytes * (total_bytes - F.col("largest.bytes")))
    return _find_unresolved_buckets(grouped).agg(cost).first()[0] or 0.0


def _compute_prefix_shingles(
    texts_df: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return each node's prefix shingles as ``bucket``.

    A prefix shingle is one that could be the rarest shingle shared with a similar node. ``left`` is
    the node's cumulative weight on that shingle and all more frequent ones. It is an upper bound on
    the shared weight, so it must meet the threshold (Bayardo, Ma and Srikant, "Scaling up all pairs
    similarity search", 2007).
    """
    shingle_words = settings.shingle_words

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                hashes, weights, offsets = compute_weighted_shingles(
                    batch["text"][row_slice], shingle_words
                )
                parent_rows = (
                    batch[row_slice]
                    .select(["node", "group"])
                    .take(expand_run_indices(np.diff(offsets))[0])
                )
                columns = [*parent_rows.columns, hashes.view(np.int64), weights]
                yield pa.record_batch(columns, ["node", "group", "shingle", "weight"])

    shingles_df = texts_df.mapInArrow(
        explode_shingles, "node long, group long, shingle long, weight double"
    )
    in_multiple_groups = (F.min("group") < F.max("group")).alias("several")
    counts_df = shingles_df.groupBy("shingle").agg(
        in_multiple_groups, F.count("*").alias("n")
    )
    shared_shingles_df = stored(counts_df.filter("several").drop("several"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
    return stored(
        shingles_df.join(shared_shingles_df, "shingle")
        .select("node", "shingle", F.sum("weight").over(frequency_window))
        .toDF("node", "bucket", "left")
        .filter(F.col("left") >= settings.threshold - _ROUNDING)
    )


def _may_meet_threshold(
    overlap_a: Column | np.ndarray,
    overlap_b: Column | np.ndarray,
    settings: NearDedupSettings,
) -> Column | np.ndarray:
    """Check whether the upper bound on two texts' similarity meets the threshold.

    Each overlap is the fraction of that text's weight on shared shingles. The similarity is at most
    1 / (1/overlap_a + 1/overlap_b - 1).
    """
    threshold = settings.threshold - _ROUNDING
    return overlap_a * overlap_b * (1 + threshold) > threshold * (overlap_a + overlap_b)


def _find_pivot_edges(
    members_df: DataFrame, node_texts_df: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    @F.arrow_udf("double")
    def similarity_udf(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        shingles = compute_weighted_shingles(texts, settings.shingle_words)
        pivot_shingles = compute_weighted_shingles(pivot_texts, settings.shingle_words)
        return pa.array(
            [
                probability_jaccard(shingles.of(i), pivot_shingles.of(i))
                for i in range(len(texts))
            ]
        )

    pairs_df = members_df.filter("node != pivot").select("node", "pivot").distinct()
    text_pairs_df = pairs_df.join(node_texts_df, "node").join(
        node_texts_df.toDF("pivot", "other"), "pivot"
    )
    is_similar = similarity_udf("text", "other") >= settings.threshold - _ROUNDING
    return stored(text_pairs_df.filter(is_similar).select("node", "pivot"))


def _find_tile_edges(
    grouped: DataFrame,
    buckets: DataFrame,
    node_texts_df: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _connect_tile_groups(tile, settings)

    return stored(
        _tiles(grouped, buckets, settings.block_bytes)
        .join(node_texts_df, "node")
        .repartition(get_shuffle_partitions(grouped), "bucket", "low", "high")
        .groupBy("bucket", "low", "high")
        .applyInArrow(find_edges, "node long, pivot long")
    )


def _tiles(grouped: DataFrame, buckets: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition unresolved buckets into blocks, replicated to tiles (``low``, ``high``).

    The largest group gets its own negatively numbered blocks, which are never paired with each
    other. These blocks are smaller when little other data has to be replicated to them, so a large
    group of duplicates is spread across many tasks.
    """
    largest_group = F.col("largest")
    other_bytes = F.col("total") - largest_group["bytes"]
    largest_block_bytes = F.least(
        F.greatest(other_bytes, F.lit(block_bytes / _FINEST_SPLIT)), F.lit(block_bytes)
    )
    n_largest_blocks = F.ceil(largest_group["bytes"] / largest_block_bytes)
    n_other_blocks = F.ceil(other_bytes / block_bytes)
    in_largest = F.col("group") == largest_group["group"]
    node_hash = F.xxhash64("node")
    block_id = F.when(in_largest, -1 - F.pmod(node_hash, n_largest_blocks)).otherwise(
        F.pmod(node_hash, n_other_blocks)
    )
    partner_blocks = F.sequence(
        F.when(in_largest, 0).otherwise(-n_largest_blocks), n_other_blocks - 1
    )
    replicated_df = grouped.join(buckets, "bucket").select(
        "bucket",
        "node",
        "group",
        block_id.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return replicated_df.withColumns(tile_keys).drop("partner")


def _connect_tile_groups(tile: pa.Table, settings: NearDedupSettings) -> pa.Table:
    """Return enough edges to connect all groups with similar texts on opposite sides of a tile."""
    shingles = compute_weighted_shingles(
        tile["text"].combine_chunks(), settings.shingle_words
    )
    unique_hashes, shingle_ids = np.unique(shingles.hashes, return_inverse=True)
    starts = shingles.bounds[:-1]
    groups = tile["group"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    is_pending = blocks == tile["low"][0].as_py()
    threshold = settings.threshold - _ROUNDING
    edges = []
    for row in np.flatnonzero(blocks == tile["high"][0].as_py()):
        is_pending[row] = False
        is_candidate = is_pending & (groups != groups[row])
        if not is_candidate.any():
            continue
        row_weights = np.zeros(len(unique_hashes))
        row_weights[shingle_ids[starts[row] : shingles.bounds[row + 1]]] = shingles.of(
            row
        )[1]
        shared_weights = row_weights.take(shingle_ids)
        row_overlap = np.add.reduceat(shared_weights, starts)
        candidate_overlap = np.add.reduceat(
            shingles.weights * (shared_weights > 0), starts
        )
        for candidate in np.flatnonzero(
            is_candidate & _may_meet_threshold(row_overlap, candidate_overlap, settings)
        ):
            if groups[candidate] == groups[row]:
                continue
            if (
                probability_jaccard(shingles.of(row), shingles.of(candidate))
                >= threshold
            ):
                edges.append((groups[row], groups[candidate]))
                groups[groups == groups[row]] = groups[candidate]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T.copy()
    return pa.table(list(endpoints), ["node", "pivot"])
