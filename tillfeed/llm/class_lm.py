"""Score texts with a class-based n-gram language model (Brown et al., 1992).

A text's probability is the product of P(class | previous classes) and P(word | class) over its
words and its end-of-text token. The count and class of every word in the corpus are stored in a
table that stays distributed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.arrays import to_binary_array, to_list_array, flatten_strings
from tillfeed.llm.corpus import apply_session_defaults, stored, text_or_empty
from tillfeed.llm.ngrams import (
    TokenizedBatch,
    count_ngrams,
    collect_most_frequent_words,
    encode_ngram_indices,
)
from tillfeed.llm.word_classes import MAX_CLASSES, Lexicon, cluster_words

UNIGRAM_SMOOTHING = 0.1
# Number of most frequent words cached in each task. All other words are looked up with a join.
MAX_CACHED_WORDS = 1 << 18
_LOOKUP_RESULT_DDL = (
    "struct<classes: binary, n_known: long, log_counts: double, log_smoothed: double,"
    " rest: array<struct<word: string, place: long, unseen: double>>>"
)


@dataclass(frozen=True)
class ClassModel:
    lexicon: Lexicon
    # Total and distinct training token counts.
    train_tokens: int
    train_types: int
    # Total word count per class, including both seen and unseen words.
    class_counts: np.ndarray
    # P(class | previous classes), with one axis per n-gram position.
    transitions: np.ndarray


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    order: int = 3,
    frequent_words: int = 768,
    rare_groups: int = 768,
    sweeps: int = 8,
) -> ClassModel:
    """Train a class-based n-gram model on every token in ``docs``.

    Texts are split on ASCII whitespace, lowercased (A-Z only) and followed by an end-of-text token.
    ``frequent_words`` and ``rare_groups`` set the size of the initial clustering table. Null and
    empty texts contribute only the end-of-text token, and duplicate rows are counted each time. On
    a tie between classes, a word keeps its current class. Without any text, all words are unseen.
    """
    texts = apply_session_defaults(docs).select(text_or_empty().alias("text"))
    lexicon = cluster_words(texts, classes, frequent_words, rare_groups, sweeps)
    sequences = _look_up_word_classes(docs, lexicon, MAX_CACHED_WORDS).select(
        "classes", "late"
    )
    ngrams = count_ngrams(
        sequences, lambda batch: _build_class_sequence(*batch.columns), classes, order
    )

    seen_counts = ngrams.reshape(-1, classes).sum(axis=0)
    class_counts = seen_counts + np.bincount(
        lexicon.unit_classes, lexicon.unseen_counts, classes
    )
    transitions = _smooth_witten_bell(ngrams, class_counts / class_counts.sum())
    return ClassModel(
        lexicon,
        int(seen_counts.sum()),
        lexicon.words.count(),
        class_counts,
        transitions,
    )


def score_texts(
    docs: DataFrame, model: ClassModel, cached_words: int = MAX_CACHED_WORDS
) -> DataFrame:
    """Return one row of scores per input row, keeping only ``doc_id`` from the input columns.

    ``score`` is the log10 probability of the whole text, and ``perplexity`` is per token. An unseen
    word has at most the weight of a word seen once. ``base_score`` is the log10 probability under a
    smoothed unigram baseline. ``n_tokens`` includes the end-of-text token, so it is 1 for a null or
    empty text; ``n_known`` counts tokens seen in training. ``cached_words`` does not affect results.
    """
    num_classes = len(model.class_counts)
    order = model.transitions.ndim
    # A word's probability is its count times this factor. Empty classes are never looked up.
    prob_per_count = (model.transitions / np.maximum(model.class_counts, 1)).ravel()
    log_prob_per_count = np.log10(np.where(prob_per_count > 0, prob_per_count, 1))

    @F.arrow_udf("double")
    def score_transitions(
        packed_classes: pa.Array, joined_classes: pa.Array
    ) -> pa.Array:
        sequence, offsets = _build_class_sequence(packed_classes, joined_classes)
        log_probs = log_prob_per_count.take(
            encode_ngram_indices(sequence, offsets, num_classes, order)
        )
        return pa.array(np.add.reduceat(log_probs, offsets[:-1]))

    n_tokens = F.length("classes").cast("long")
    smoothed_total = model.train_tokens + UNIGRAM_SMOOTHING * (model.train_types + 1)
    scored = _look_up_word_classes(
        apply_session_defaults(docs), model.lexicon, cached_words
    ).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        "n_known",
        (F.col("log_smoothed") - n_tokens * math.log10(smoothed_total)).alias(
            "base_score"
        ),
        (F.col("log_counts") + score_transitions("classes", "late")).alias("score"),
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _smooth_witten_bell(ngrams: np.ndarray, unigram: np.ndarray) -> np.ndarray:
    """Interpolate with the next lower order, weighted by each history's distinct continuations."""
    if ngrams.ndim == 1:
        return unigram
    lower_order = _smooth_witten_bell(ngrams.sum(axis=0), unigram)
    num_types = np.maximum(np.count_nonzero(ngrams, axis=-1, keepdims=True), 1)
    return (ngrams + num_types * lower_order) / (
        ngrams.sum(axis=-1, keepdims=True) + num_types
    )


def _look_up_word_classes(
    docs: DataFrame, lexicon: Lexicon, cached_words: int
) -> DataFrame:
    """Return each row's token ``classes``, those resolved by join (``late``), and count totals."""
    cache_lookup = _look_up_cached(
        text_or_empty(),
        lexicon,
        collect_most_frequent_words(lexicon.words, cached_words),
    )
    df = docs.select("doc_id", cache_lookup.alias("found"))
    df = stored(
        df.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*")
    )

    count = F.col("count")
    aggregations = {
        "n_known": F.count(count),
        "log_counts": F.sum(F.log10(F.coalesce(count, "unseen"))),
        "log_smoothed": F.sum(F.log10(F.coalesce(count, F.lit(0)) + UNIGRAM_SMOOTHING)),
    }
    joined_classes = F.collect_list(
        F.col("place") * MAX_CLASSES + F.col("word_class")
    ).alias("late")
    uncached = (
        df.select("row", F.inline("rest"))
        .join(lexicon.words, "word", "left")
        .groupBy("row")
        .agg(joined_classes, *(expr.alias(name) for name, expr in aggregations.items()))
    )
    totals = (
        (df[name] + F.coalesce(uncached[name], F.lit(0))).alias(name)
        for name in aggregations
    )
    return df.join(uncached, "row", "left").select("doc_id", "classes", "late", *totals)


def _look_up_cached(text: Column, lexicon: Lexicon, cache: pa.Table) -> Column:
    """Look up a text's words in ``cache``. Misses get their unit's class and go into ``rest``."""
    units = lexicon.units
    unit_classes = lexicon.unit_classes
    unseen_shares = lexicon.unseen_shares

    @F.arrow_udf(_LOOKUP_RESULT_DDL)
    def look_up(texts: pa.Array) -> pa.Array:
        tokens = TokenizedBatch(texts)
        word_units = units.of(tokens.words)
        entries = cache.drop_columns("word").take(
            pc.index_in(tokens.words, cache["word"])
        )
        counts, classes = (column.fill_null(0).to_numpy() for column in entries.columns)
        classes = np.where(counts > 0, classes, unit_classes[word_units]).astype(
            np.uint8
        )

        def sum_log_counts(smoothing: float) -> np.ndarray:
            log_counts = np.log10(np.where(counts > 0, counts + smoothing, 1))
            return tokens.sum_per_text(log_counts.take(tokens.indices))

        cache_misses = np.flatnonzero((counts == 0).take(tokens.indices))
        word_indices = tokens.indices[cache_misses]
        offsets = cache_misses.searchsorted(tokens.bounds)
        positions = cache_misses - np.repeat(tokens.bounds[:-1], np.diff(offsets))
        uncached = [
            tokens.words.take(word_indices),
            positions,
            unseen_shares[word_units[word_indices]],
        ]
        fields = {
            "classes": to_binary_array(classes.take(tokens.indices), tokens.bounds),
            "n_known": np.diff(tokens.bounds - offsets),
            "log_counts": sum_log_counts(0),
            "log_smoothed": sum_log_counts(UNIGRAM_SMOOTHING),
            "rest": to_list_array(
                pa.StructArray.from_arrays(uncached, ["word", "place", "unseen"]),
                offsets,
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return look_up(text)


def _build_class_sequence(
    packed_classes: pa.Array, joined_classes: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's token classes, updated with the join results, and the per-text offsets."""
    sequence, offsets = flatten_strings(packed_classes)
    positions, classes = np.divmod(joined_classes.flatten().to_numpy(), MAX_CLASSES)
    sequence = sequence.copy()
    sequence[
        np.repeat(offsets[:-1], joined_classes.value_lengths().fill_null(0)) + positions
    ] = classes
    return sequence, offsets
