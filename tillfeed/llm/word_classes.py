"""Assign a class to every word in a corpus using exchange clustering.

Clustering first runs on a bounded-size table, in which rare words with the same prefix and suffix
are grouped into one *unit*. A parallel exchange step then reassigns each vocabulary word
individually, as in Uszkoreit and Brants, "Distributed word clustering for large scale class-based
language modeling in machine translation" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.arrays import to_binary_array, flatten_strings, mix
from tillfeed.llm.corpus import stored
from tillfeed.llm.exchange import run_exchange_clustering, run_batch_exchange_step
from tillfeed.llm.ngrams import (
    END,
    TokenizedBatch,
    count_ngrams,
    count_words,
    collect_most_frequent_words,
)

# A neighbour's side (left or right) and class must fit in a single byte.
MAX_CLASSES = 128


@dataclass(frozen=True)
class UnitIndex:
    """Maps words to unit IDs: the end token (0), then frequent words, then rare-word groups."""

    frequent: pa.Array
    groups: int

    def __len__(self) -> int:
        return len(self.frequent) + self.groups

    def of(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_strings(words)
        data = np.append(data, np.uint8(0)).astype(np.uint64)
        first = offsets[:-1]
        last = np.maximum(offsets[1:] - 1, offsets[:-1])
        prefix = data[first] << np.uint64(16) | data[
            np.minimum(first + 1, last)
        ] << np.uint64(8)
        group_ids = (mix(prefix | data[last]) % np.uint64(self.groups)).view(np.int64)
        frequent_ids = pc.index_in(words, self.frequent).fill_null(-1).to_numpy()
        return np.where(frequent_ids >= 0, frequent_ids, len(self.frequent) + group_ids)


@dataclass(frozen=True)
class Lexicon:
    # One row per training ``word``, with its ``count`` and ``word_class``.
    words: DataFrame
    # Out-of-vocabulary words use their unit's class. Per unit, ``unseen_counts`` is the estimated
    # total count of all unseen words, and ``unseen_shares`` is the estimated count of a single one.
    units: UnitIndex
    unit_classes: np.ndarray
    unseen_counts: np.ndarray
    unseen_shares: np.ndarray


def cluster_words(
    texts: DataFrame, classes: int, frequent_words: int, rare_groups: int, sweeps: int
) -> Lexicon:
    if not 2 <= classes <= MAX_CLASSES:
        raise ValueError(f"a model has from 2 to {MAX_CLASSES} classes")
    word_counts = count_words(texts)
    top_words = collect_most_frequent_words(
        word_counts.filter(F.col("word") != END), frequent_words
    )["word"]
    units = UnitIndex(pa.array([END, *top_words.to_pylist()]), rare_groups)

    def encode_unit_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens = TokenizedBatch(batch["text"])
        return units.of(tokens.words).take(tokens.indices), tokens.bounds

    bigrams = count_ngrams(texts, encode_unit_ids, len(units), 2)
    unit_classes, class_bigrams = run_exchange_clustering(bigrams, classes, sweeps)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = TokenizedBatch(batch["text"])
            yield _count_neighbours(
                tokens, unit_classes[units.of(tokens.words)], classes
            )

    def reassign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, contexts in _sum_neighbours(batches, classes):
            new_classes = run_batch_exchange_step(
                class_bigrams, contexts, unit_classes[units.of(words)]
            )
            columns = [
                words,
                contexts[:, :classes].sum(axis=1),
                new_classes.astype(np.int32),
            ]
            yield pa.record_batch(columns, ["word", "count", "word_class"])

    words_df = stored(
        texts.mapInArrow(count_contexts, "word string, kinds binary, counts binary")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(reassign_classes, "word string, count long, word_class int")
    )
    unseen_counts, unseen_shares = _estimate_unseen_counts(word_counts, units)
    unseen_counts[0] = unseen_shares[0] = not bigrams.any()
    return Lexicon(words_df, units, unit_classes, unseen_counts, unseen_shares)


def _count_neighbours(
    tokens: TokenizedBatch, word_classes: np.ndarray, n_classes: int
) -> pa.RecordBatch:
    """Return each word's neighbour classes (``kinds``: left, then right) and their ``counts``."""
    token_classes = word_classes.take(tokens.indices)
    row_offsets = tokens.indices * np.int64(2 * n_classes)
    context_ids = np.stack(
        [np.roll(token_classes, 1), n_classes + np.roll(token_classes, -1)]
    )
    flat_indices, counts = np.unique(row_offsets + context_ids, return_counts=True)
    offsets = flat_indices.searchsorted(
        np.arange(len(tokens.words) + 1) * 2 * n_classes
    )
    kinds = to_binary_array((flat_indices % (2 * n_classes)).astype(np.uint8), offsets)
    columns = [tokens.words, kinds, to_binary_array(counts.astype(np.uint32), offsets)]
    return pa.record_batch(columns, ["word", "kinds", "counts"])


def _sum_neighbours(
    batches: Iterator[pa.RecordBatch], n_classes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Aggregate a stream of rows sorted by word, yielding distinct words and their dense counts."""
    words = pa.array([], pa.string())
    contexts = np.zeros((0, 2 * n_classes), np.int64)
    for batch in batches:
        encoded = pa.concat_arrays(
            [words, batch["word"].cast(pa.string())]
        ).dictionary_encode()
        kinds, offsets = flatten_strings(batch["kinds"])
        word_idx = np.repeat(encoded.indices[len(words) :].to_numpy(), np.diff(offsets))
        sums = np.zeros((len(encoded.dictionary), 2 * n_classes), np.int64)
        sums[: len(words)] = contexts
        counts = flatten_strings(batch["counts"])[0].view(np.uint32).astype(np.int64)
        np.add.at(sums.reshape(-1), word_idx * 2 * n_classes + kinds, counts)
        yield encoded.dictionary[:-1], sums[:-1]
        words = encoded.dictionary[-1:]
        contexts = sums[-1:]
    yield words, contexts


def _estimate_unseen_counts(
    word_counts: DataFrame, units: UnitIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate, per unit, the total count of unseen words and the count of a single unseen word.

    The total is the Good-Turing estimate: the number of singletons, plus one. It is split evenly
    among the unseen words, whose number is the Chao estimate from singletons and doubletons.
    """

    @F.arrow_udf("long")
    def unit_id_udf(words: pa.Array) -> pa.Array:
        return pa.array(units.of(words))

    singletons, doubletons = count_of_counts = np.zeros((2, len(units)))
    rare_df = (
        word_counts.filter("count <= 2")
        .select(unit_id_udf("word"), "count")
        .toDF("unit", "times")
    )
    for unit, frequency, n_words in rare_df.groupBy("unit", "times").count().collect():
        count_of_counts[frequency - 1, unit] = n_words
    unseen = singletons + 1
    unseen[: len(units.frequent)] = 0
    return unseen, unseen / np.maximum(
        singletons * (singletons - 1) / (2 * doubletons + 2), singletons + 1
    )
