"""Mine collocations: phrases that occur far more often than the counts of their parts predict.

Each text shard is converted to count transducers, one per range of sorted phrases. Spark shuffles
them by range, then the transducers are merged and rare phrases are pruned. A candidate's subphrase
counts come from composing an acceptor of those subphrases with the merged transducer of their range.

Range boundaries are sample quantiles, as in a distributed sort, so phrases that start with a common
word are spread over many tasks. The sample only affects partitioning, never the counts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.llm import count_transducers
from tillfeed.llm.arrays import iter_batch_slices
from tillfeed.llm.corpus import (
    apply_session_defaults,
    get_shuffle_partitions,
    stored,
    text_or_empty,
)

UNKNOWN_LANGUAGE = "und"

_SHARD_BYTES = 3 << 20
_SAMPLE_INTERVAL_BYTES = 4 << 10
_SAMPLES_PER_RANGE = 64
# Limits on the sample collected to the driver and on the boundaries sent to every task.
_MAX_SAMPLES = 1 << 21
_MAX_RANGES = 1 << 18
_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class CollocationSettings:
    max_words: int = 5
    min_count: int = 100
    # Drop a phrase if a longer phrase containing it has at least this percentage of its count.
    nested_percent: int = 100
    # The next two settings limit task memory and do not affect results: the approximate bytes of
    # text per range, and the approximate number of subphrases looked up per composition.
    range_bytes: int = 3 << 20
    parts_at_once: int = 100_000

    def __post_init__(self) -> None:
        if not 2 <= self.max_words <= 255 or self.min_count < 1:
            raise ValueError(
                "max_words must be from 2 to 255, and min_count at least 1"
            )


def mine_collocations(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return one row per ``lang`` and multi-word ``phrase`` seen at least ``min_count`` times.

    Texts are lowercased (A-Z only) and split on spaces and tabs. Phrases never span a line break
    or any of ``.,;:!?``. ``a`` is the phrase count, including overlaps, and ``n`` is the language's
    total word count. Splitting a phrase in two gives subphrases with counts ``l`` and ``r``, and
    the exact ``score`` floor(1000 a n / (l r)); the first lowest-scoring split is used. Phrases
    that mostly occur inside one longer phrase are dropped.

    A null ``lang`` becomes ``und``, and null or blank texts have no words. Duplicate rows are
    counted each time, and texts are never truncated. Only ``lang`` and ``text`` are read, so other
    columns may contain anything. Empty input returns no rows.
    """
    # Hex-encode the language so that any value is a single word.
    group = F.hex(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)))
    texts = apply_session_defaults(docs).select(
        _path(group).alias("group"),
        F.concat(text_or_empty(), F.lit("\n")).cast("binary").alias("text"),
    )
    boundaries = _sample_range_boundaries(texts, settings)
    counts = _count_frequent_phrases(texts, boundaries, settings)
    candidates = _drop_nested_phrases(
        counts.filter(F.size("words") > 1), settings.nested_percent
    )
    with_counts = _with_subphrase_counts(
        candidates, counts, boundaries, settings.parts_at_once
    )
    return with_counts.withColumn(
        "cut", find_min_score_split(F.col("a"), F.col("parts"))
    ).select(
        F.unhex("group").cast("string").alias("lang"),
        "phrase",
        "a",
        "cut.l",
        "cut.r",
        F.col("parts")[0].alias("n"),
        "cut.score",
    )


def top_collocations_per_language(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return each language's ``top_n`` rows with a ``rank`` by score, count, then phrase bytes."""
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]

    def keep_top_n(df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top_n)

    # Rank within salted partitions first, so that no task sorts all phrases of a language.
    salt = F.pmod(F.xxhash64("phrase"), F.lit(get_shuffle_partitions(collocations)))
    return keep_top_n(keep_top_n(collocations, "lang", salt), "lang")


def find_min_score_split(count: Column, parts: Column) -> Column:
    """Return the ``score``, ``k``, ``l`` and ``r`` of a phrase's first lowest-scoring split.

    ``parts`` maps k to the count of the k-word prefix, -k to the count of the remaining suffix,
    and 0 to the total word count.
    """

    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(19,0)")

    def score_split(k: Column) -> Column:
        observed = to_decimal(count) * to_decimal(parts[0]) * 1000
        expected = to_decimal(parts[k]) * to_decimal(parts[-k])
        score = F.call_function("div", observed, expected).alias("score")
        return F.struct(score, k.alias("k"), parts[k].alias("l"), parts[-k].alias("r"))

    return F.array_min(
        F.transform(F.filter(F.map_keys(parts), lambda k: k > 0), score_split)
    )


def _path(*labels: Column | str) -> Column:
    return F.concat_ws(" ", *labels, F.lit("")).cast("binary")


def _sample_range_boundaries(
    texts: DataFrame, settings: CollocationSettings
) -> list[bytes]:
    """Return the sorted start paths of all ranges except the first, estimated from a sample."""
    rate = max(1 / _SAMPLE_INTERVAL_BYTES, _SAMPLES_PER_RANGE / settings.range_bytes)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in filter(len, batches):
            paths = count_transducers.sample_paths(
                *batch.columns, rate, settings.max_words, rng
            )
            yield pa.record_batch({"path": paths})

    sample = stored(texts.mapInArrow(sample_partition, "path binary"))
    sample_size = max(sample.count(), 1)
    min_ranges = _RANGES_PER_TASK * get_shuffle_partitions(texts)
    num_ranges = min(
        max(int(sample_size / rate / settings.range_bytes), min_ranges), _MAX_RANGES
    )
    fraction = (
        min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES, sample_size) / sample_size
    )
    paths = sample.sample(fraction, seed=0).toArrow().sort_by("path")["path"]
    indices = np.arange(1, num_ranges) * len(paths) // num_ranges
    return sorted(set(paths.take(indices[indices > 0]).to_pylist()))


def _count_frequent_phrases(
    texts: DataFrame, boundaries: list[bytes], settings: CollocationSettings
) -> DataFrame:
    """Return the merged transducer as ``group``, ``words`` and ``count`` columns.

    A row with empty ``words`` holds the group's total word count.
    """

    def build_transducers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        boundary_array = pa.array(boundaries, pa.binary())
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _SHARD_BYTES, len(batch)):
                shard = batch[row_slice].columns
                yield from count_transducers.build_shard_transducers(
                    *shard, boundary_array, settings.max_words
                )

    def merge_transducers(
        key: tuple[pa.Scalar, ...], transducers: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        range_id = key[0].as_py()
        range_bounds = boundaries[max(range_id - 1, 0) : range_id + 1]
        # Prose yields about one arc per three bytes, which leaves headroom for sampling error.
        max_arcs = settings.range_bytes
        yield from count_transducers.merge_transducer_counts(
            transducers, range_bounds, settings.min_count, max_arcs
        )

    num_partitions = max(
        get_shuffle_partitions(texts), len(boundaries) // _RANGES_PER_TASK
    )
    labels = F.split(F.col("path").cast("string"), " ")
    return stored(
        texts.mapInArrow(build_transducers, count_transducers.TRANSDUCER_DDL)
        .repartitionById(num_partitions, "range")
        .groupBy("range")
        .applyInArrow(merge_transducers, "path binary, count long")
        .groupBy("path")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= settings.min_count)
        .select(labels[0], F.slice(labels, 2, F.size(labels) - 2), "count")
        .toDF("group", "words", "count")
    )


def _drop_nested_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases for which one longer phrase accounts for at least ``percent`` of occurrences.

    Extending a phrase never increases its count, so checking one more word on each side is enough.
    """
    subphrases = F.array(
        *(F.slice("words", start, F.size("words") - 1) for start in (1, 2))
    )
    extension_counts = (
        candidates.filter(F.size("words") > 2)
        .select("group", F.explode(subphrases).alias("words"), "count")
        .groupBy("group", "words")
        .agg(F.max("count").alias("longer"))
    )
    not_nested = F.col("longer").isNull() | (
        100 * F.col("longer") < percent * F.col("count")
    )
    return stored(
        candidates.join(extension_counts, ["group", "words"], "left")
        .filter(not_nested)
        .drop("longer")
    )


def _with_subphrase_counts(
    candidates: DataFrame,
    counts: DataFrame,
    boundaries: list[bytes],
    parts_at_once: int,
) -> DataFrame:
    """Return each candidate's ``group``, ``phrase``, count ``a`` and subphrase counts ``parts``.

    See ``find_min_score_split`` for the format of ``parts``. To handle skew, a range with many
    lookups, such as that of a common word, is replicated across several salt values (``lane``).
    """

    @F.arrow_udf("int")
    def get_range_id(paths: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, path) for path in paths.to_pylist()], pa.int32()
        )

    def look_up_counts(queries: pa.Table, path_counts: pa.Table) -> pa.Table:
        queries, path_counts = queries.sort_by("path"), path_counts.sort_by("path")
        query_paths, paths = (
            table["path"].combine_chunks() for table in (queries, path_counts)
        )
        query_counts = count_transducers.looked_up(
            query_paths, paths, path_counts["count"].to_numpy()
        )
        return queries.select(["group", "phrase", "a", "k"]).append_column(
            "count", pa.array(query_counts)
        )

    k, num_words = F.col("k"), F.size("words")
    subphrase = F.when(k >= 0, F.slice("words", 1, k)).otherwise(
        F.slice("words", 1 - k, num_words)
    )
    queries = stored(
        candidates.withColumn("k", F.explode(F.sequence(1 - num_words, num_words - 1)))
        .select(
            "group", F.array_join("words", " "), "count", "k", _path("group", subphrase)
        )
        .toDF("group", "phrase", "a", "k", "path")
        .withColumn("range", get_range_id("path"))
    )
    salt_counts = stored(
        queries.groupBy("range").agg(
            F.ceil(F.count("*") / parts_at_once).alias("lanes")
        )
    )
    queries = queries.join(salt_counts, "range").withColumn(
        "lane", F.pmod(F.xxhash64("phrase"), "lanes")
    )
    path_counts = (
        counts.select(_path("group", "words").alias("path"), "count")
        .withColumn("range", get_range_id("path"))
        .join(salt_counts, "range")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    )
    queries, path_counts = (
        df.drop("lanes")
        .repartition(get_shuffle_partitions(df), "range", "lane")
        .groupBy("range", "lane")
        for df in (queries, path_counts)
    )
    return (
        queries.cogroup(path_counts)
        .applyInArrow(
            look_up_counts, "group string, phrase string, a long, k int, count long"
        )
        .groupBy("group", "phrase", "a")
        .agg(F.map_from_entries(F.collect_list(F.struct("k", "count"))).alias("parts"))
    )
