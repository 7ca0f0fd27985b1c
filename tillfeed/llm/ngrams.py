"""Tokenization and corpus-wide word and n-gram counts for language models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.arrays import lengths_to_offsets
from tillfeed.llm.corpus import stored

# End-of-text token. It cannot collide with a word because words are never empty.
END = ""
# Dense n-gram tables are collected to the driver, so their size is capped.
_MAX_CELLS = 1 << 24


class TokenizedBatch:
    """A dictionary-encoded batch of texts: distinct ``words`` and each token's index into them."""

    def __init__(self, texts: pa.Array):
        # Append a space to each text so that splitting yields one trailing empty string, END.
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        terminated = pc.if_else(
            pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")
        )
        token_lists = pc.ascii_split_whitespace(terminated)
        encoded = token_lists.flatten().dictionary_encode()
        self.words = encoded.dictionary
        self.indices = encoded.indices.to_numpy()
        self.bounds = lengths_to_offsets(token_lists.value_lengths().to_numpy())

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


def encode_ngram_indices(
    symbols: np.ndarray, offsets: np.ndarray, base: int, order: int
) -> np.ndarray:
    """Encode the n-gram ending at each symbol as one integer. Texts are left-padded with zeros."""
    shifted = symbols.astype(np.int64)
    ngram_indices = shifted.copy()
    for lag in range(1, order):
        shifted = np.roll(shifted, 1)
        shifted[offsets[:-1]] = 0
        ngram_indices += shifted * base**lag
    return ngram_indices


def count_ngrams(
    df: DataFrame,
    extract_symbols: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    base: int,
    order: int,
) -> np.ndarray:
    """Return a dense table of n-gram counts.

    ``extract_symbols`` returns the symbols and text offsets of a batch.
    """
    if base**order > _MAX_CELLS:
        raise ValueError(f"a table of n-grams has at most {_MAX_CELLS} cells")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(base**order, np.int64)
        for batch in batches:
            np.add.at(
                counts, encode_ngram_indices(*extract_symbols(batch), base, order), 1
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells.astype(np.int32), "count": counts[nonzero_cells]}
        )

    sparse_counts = (
        df.mapInArrow(count_partition, "cell int, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    dense_counts = np.zeros(base**order)
    dense_counts[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    return dense_counts.reshape((base,) * order)


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return the ``count`` of every ``word`` in the texts, including ``END``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = TokenizedBatch(batch["text"])
            yield pa.record_batch(
                {"word": tokens.words, "count": np.bincount(tokens.indices)}
            )

    partial_counts_df = texts_df.mapInArrow(count_partition, "word string, count long")
    return stored(partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")))


def collect_most_frequent_words(vocabulary_df: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent words, sorted by descending count.

    Words with equal counts are kept or dropped together. The cutoff comes from a histogram of
    counts, which is small because N tokens have fewer than sqrt(2N) distinct counts. A top-k would
    instead send ``max_words`` rows from every task to a single one.
    """
    histogram = (
        vocabulary_df.groupBy("count").agg(F.count("*").alias("words")).collect()
    )
    histogram.sort(reverse=True)
    cumulative_words = accumulate(row.words for row in histogram)
    cutoff_count = next(
        (
            row[0]
            for row, total in zip(histogram, cumulative_words)
            if total > max_words
        ),
        0,
    )
    top_words = vocabulary_df.filter(F.col("count") > cutoff_count).toArrow()
    return top_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()
