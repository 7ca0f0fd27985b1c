"""NumPy helpers for working on the bytes of Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this size, so that their arrays stay in the CPU's cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 10
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
# Entry n keeps the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the n + 1 offsets that bound them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_batch_slices(
    texts: pa.Array, size: int = SLICE_BYTES, rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Cut strings into runs of at most ``size`` bytes and ``rows`` rows; a longer one is alone."""
    _, bounds = flatten_strings(texts)
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        end = min(max(fitting, start + 1), start + rows)
        yield slice(start, end)
        start = end


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """For each position up to the end, the next eight bytes as a little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The n + 1 offsets of n consecutive runs."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of consecutive runs, the number of its run and its place in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before. The first does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of consecutive runs of values."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
