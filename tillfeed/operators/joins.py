"""Join helpers that avoid nested loop joins and single-task bottlenecks on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.scratch import materialize

_NGRAM_SIZES = [1, 2, 4, 8, 16, 32]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join to an aggregate grouped by the same ``keys``, preserving skew join optimization.

    Spark splits skewed partitions only if both sides come directly from a shuffle, but it would
    reuse the aggregate's partitioning. Null-safe keys hash differently, which forces a reshuffle.
    """
    return join_null_safe(rows, aggregate.dropna(subset=list(keys)), keys, how)


def hint_shuffle_join(lookup_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the lookup table is never broadcast.

    Spark estimates the table's size from its compressed source columns, regardless of how many keys
    each row generates. It could estimate hundreds of megabytes as a few and collect them on the
    driver.
    """
    return lookup_df.hint("merge")


def resolve_distinct(
    rows: DataFrame, keys: Sequence[str], resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``resolve`` on the distinct ``keys`` only, and join the results back to ``rows``.

    The large table is joined only once, however many joins the lookup needs. It is not shuffled at
    all if the materialized results are small enough to broadcast.
    """
    resolved_df = materialize(resolve(rows.select(*keys).distinct()))
    return join_null_safe(rows, resolved_df, keys, "left")


def non_null_mask(columns: Sequence[str]) -> Column:
    """Return a bit mask of the columns that are not null."""
    return F.expr(
        " + ".join(f"nvl2({name}, {1 << i}, 0)" for i, name in enumerate(columns))
    )


def expand_wildcards(
    lookup_df: DataFrame, columns: Sequence[str], masks: Iterable[int] | None = None
) -> DataFrame:
    """Repeat each row once per ``non_null_mask`` it satisfies, nulling columns outside the mask.

    A null-safe join to the result treats nulls on the left as wildcards: each column must be null
    or equal. By default all masks are generated, which is only suitable for a few columns.
    """
    masks = range(1 << len(columns)) if masks is None else masks
    mask = F.col("_pattern")
    masked_columns = {
        name: F.when(mask.bitwiseAND(1 << i) != 0, F.col(name))
        for i, name in enumerate(columns)
    }
    return (
        lookup_df.withColumn(
            "_pattern", F.explode(F.lit(list(masks)).cast("array<int>"))
        )
        .filter(non_null_mask(columns).bitwiseAND(mask) == mask)
        .withColumns(masked_columns)
        .drop("_pattern")
    )


def find_substring_pairs(needles_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return all distinct pairs of a non-empty ``needle`` and a ``text`` that contains it.

    A text that contains the needle also contains all of its n-grams. Each needle is therefore
    compared only with the texts that share its rarest long n-gram, without missing any pair.
    """
    postings_df = _explode_ngrams(
        texts_df.select("text")
        .distinct()
        .withColumn("width", F.explode(F.lit(_NGRAM_SIZES))),
        "text",
    )
    max_width = F.array_max(
        F.filter(F.lit(_NGRAM_SIZES), lambda width: width <= F.length("needle"))
    )
    rarest_ngrams_df = (
        _explode_ngrams(
            needles_df.select("needle").distinct().withColumn("width", max_width),
            "needle",
        )
        .transform(
            join_aggregate,
            hint_shuffle_join(postings_df.groupBy("gram").count()),
            ["gram"],
            "left",
        )
        .groupBy("needle")
        .agg(F.min(F.struct("count", "gram")).gram.alias("gram"))
    )
    return (
        rarest_ngrams_df.join(hint_shuffle_join(postings_df), "gram")
        .filter(F.contains("text", "needle"))
        .drop("gram")
    )


def _explode_ngrams(rows: DataFrame, column: str) -> DataFrame:
    width = F.col("width")
    starts = F.sequence(F.lit(1), F.length(column) - width + 1)
    ngrams = F.array_distinct(
        F.transform(starts, lambda start: F.substr(column, start, width))
    )
    return rows.filter(F.length(column) >= width).select(
        column, F.explode(ngrams).alias("gram")
    )


def running_max_as_of(probes_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the maximum event ``value`` as of each distinct ``(key, at)`` in ``probes_df``.

    The as-of join runs in two stages so that a hot key is never sorted by a single task: a running
    maximum within each hour, and another over the key's hourly maxima.
    """
    timeline_df = (
        events_df.select("key", "at", "value", F.lit(False).alias("asked"))
        .unionByName(probes_df.select("key", "at", F.lit(True).alias("asked")), True)
        .groupBy("key", "at")
        .agg(F.max("value").alias("value"), F.max("asked").alias("asked"))
        .withColumn("hour", F.unix_date(F.col("at").cast("date")) * 24 + F.hour("at"))
    )
    prior_hours_window = (
        Window.partitionBy("key")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_df = (
        timeline_df.groupBy("key", "hour")
        .agg(F.max("value").alias("value"))
        .select("key", "hour", F.max("value").over(prior_hours_window).alias("carried"))
    )
    max_within_hour = F.max("value").over(
        Window.partitionBy("key", "hour").orderBy("at")
    )
    return (
        timeline_df.withColumn("value", max_within_hour)
        .filter("asked")
        .join(prior_max_df, ["key", "hour"])
        .select("key", "at", F.greatest("value", "carried").alias("value"))
    )
