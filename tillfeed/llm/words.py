"""Vectorized tokenization and word hashing, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillfeed.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    flatten_strings,
    mix,
    expand_run_indices,
)

# UTF-8 lead bytes of the Latin-1 symbols (U+0080-00BF) and general punctuation (U+2000-207F).
_LATIN_SYMBOL_LEAD_BYTE = 0xC2
_PUNCTUATION_LEAD_BYTE = 0xE2
_PUNCTUATION_SECOND_BYTES = (0x80, 0x81)


def outside_spaces(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def outside_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the lowercase UTF-8 bytes that are not whitespace or common punctuation."""
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    word_mask = is_letter | ((data >= ord("0")) & (data <= ord("9"))) | (data >= 0x80)
    symbol_idx = np.flatnonzero(data[:-1] == _LATIN_SYMBOL_LEAD_BYTE)
    punct_idx = np.flatnonzero(data[:-2] == _PUNCTUATION_LEAD_BYTE)
    punct_idx = punct_idx[np.isin(data[punct_idx + 1], _PUNCTUATION_SECOND_BYTES)]
    word_mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return word_mask


def hash_words(
    texts: pa.Array, word_mask_fn: Callable[[np.ndarray], np.ndarray] = outside_spaces
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every lowercased word, in order, and each text's word count."""
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    word_mask = word_mask_fn(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return hash_spans(sliding_uint64_view(data), starts, lengths), np.diff(
        starts.searchsorted(offsets)
    )


def hash_spans(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span in full, given the ``sliding_uint64_view`` of the underlying buffer."""
    first_chunks = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix(first_chunks) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    run_idx, chunk_idx = expand_run_indices((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[run_idx]
    offsets = 8 * (chunk_idx + 1)
    tail_chunks = (
        uint64_view[starts[span_idx] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(hashes, span_idx, mix(mix(tail_chunks) + offsets.astype(np.uint64)))
    return mix(hashes)
