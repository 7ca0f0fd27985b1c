"""Weighted shingling, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity", 2020. With equal weights, this reduces to the ordinary Jaccard similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillfeed.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    mix,
    expand_run_indices,
)
from tillfeed.llm.words import hash_words

_HALF_WORD_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Shingles(NamedTuple):
    """Distinct shingles per text. Text i occupies ``bounds[i]:bounds[i + 1]``, sorted by hash."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.hashes[span], self.weights[span]


def compute_weighted_shingles(texts: pa.Array, shingle_words: int) -> Shingles:
    """Compute lowercased word shingles, weighted by 1 + ln(count) and normalized per text.

    Each text's weights sum to 1. Log scaling stops a heavily repeated line from dominating a text.
    A text with fewer than ``shingle_words`` words, including an empty one, yields a single shingle.
    """
    word_hashes, word_counts = hash_words(texts)
    text_idx, word_idx = expand_run_indices(word_counts)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[padded_offsets[text_idx] + word_idx] = word_hashes
    rolling_hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for step in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64 + padded[step : step + len(rolling_hashes)]
        )

    spans = zip(padded_offsets, padded_offsets[1:] - shingle_words + 1)
    hashes = np.concatenate(
        [np.sort(rolling_hashes[start:end]) for start, end in spans]
    )
    shingle_offsets = lengths_to_offsets(np.diff(padded_offsets) - shingle_words + 1)
    is_run_start = run_start_mask(hashes)
    is_run_start[shingle_offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    bounds = run_starts.searchsorted(shingle_offsets)
    weights = 1 + np.log(np.diff(run_starts, append=len(hashes)))
    weights /= np.repeat(np.add.reduceat(weights, bounds[:-1]), np.diff(bounds))
    return Shingles(hashes[run_starts], weights, bounds)


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``num_registers`` registers for each text.

    Two texts match in a given register with probability equal to their similarity. Each shingle is
    a Poisson process whose rate is its weight. Arrivals go to random registers, and each register
    stores the shingle that arrives first. A shingle is dropped once its arrival time passes the
    maximum over its text's registers, which for most shingles takes a single arrival.
    """
    num_texts = len(shingles.bounds) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    registers = np.zeros(num_texts * num_registers, np.uint64)
    hashes = shingles.hashes
    mean_intervals = 1 / shingles.weights
    text_idx = np.repeat(np.arange(num_texts), np.diff(shingles.bounds))
    last_times = np.zeros(len(hashes))
    num_arrivals = 0
    while len(hashes):
        # Few shingles need many arrivals, so sample them in increasingly large batches.
        batch = np.arange(
            num_arrivals, num_arrivals + 1 + num_arrivals // 2, dtype=np.uint64
        )
        random_bits = mix(hashes + batch[:, None] * GOLDEN_RATIO_64)
        uniform = ((random_bits >> _HALF_WORD_BITS).view(np.int64) + 0.5) / 2.0**32
        times = last_times - np.cumsum(np.log(uniform), axis=0) * mean_intervals
        register_idx = text_idx * num_registers + (
            (random_bits & _LOW_32_MASK) * np.uint64(num_registers) >> _HALF_WORD_BITS
        ).view(np.int64)
        np.minimum.at(min_times, register_idx.ravel(), times.ravel())
        earliest_idx = np.flatnonzero(times == min_times.take(register_idx))
        registers[register_idx.take(earliest_idx)] = hashes[earliest_idx % len(hashes)]

        active = np.flatnonzero(
            times[-1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_idx]
        )
        hashes = hashes[active]
        mean_intervals = mean_intervals[active]
        text_idx = text_idx[active]
        last_times = times[-1][active]
        num_arrivals += len(batch)
    return registers.reshape(num_texts, num_registers)


def compute_band_keys(registers: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one signed 64-bit LSH key per text and band."""
    banded = registers.reshape(len(registers), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(banded.shape[2]):
        keys = mix(keys * GOLDEN_RATIO_64 + banded[:, :, row])
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the sum over shared shingles i of 1 / (sum over all j of max(xj / xi, yj / yi))."""
    right_idx = right[0].searchsorted(left[0]).clip(max=len(right[0]) - 1)
    is_shared = right[0][right_idx] == left[0]
    x = left[1][is_shared]
    y = right[1][right_idx[is_shared]]
    # In ascending order of x / y, the maximum is the y term up to i and the x term after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)))
