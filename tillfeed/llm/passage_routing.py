"""Partition text into buckets so that identical windows always land in the same bucket.

A window's *anchor* is its minimizer (the smallest of its short substrings under a fixed ordering)
and determines the bucket. Adjacent windows usually share an anchor, so they are shuffled together
as one *piece* of text. This shuffles under four bytes per input byte, compared with ``width`` bytes
for individual windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillfeed.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    sliding_uint64_view,
    flatten_strings,
    mix,
    expand_run_indices,
)

_SECTION_BYTES = 7 << 20
_SCAN_WINDOWS = 1 << 15
_LOW_BITS = np.uint64((1 << 24) - 1)
_TIE_BITS = np.uint64((1 << 48) - 1)


@dataclass(frozen=True)
class PassageRouter:
    """Splits texts into pieces that contain each window of ``width`` bytes exactly once.

    With ``singly``, each window is its own piece and is routed by a hash of all its bytes. This
    spreads the windows that share an anchor across buckets, at a much higher cost.
    """

    width: int
    singly: bool = False

    @property
    def anchor_bytes(self) -> int:
        return max(8, 2 * self.width // 5)

    def pieces(self, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``row``, ``start`` (text offset), ``piece``, ``anchor_at``, ``route``."""
        data, offsets = flatten_strings(texts)
        section_size = _SECTION_BYTES // self.width if self.singly else _SECTION_BYTES
        for start in range(0, len(data) - self.width + 1, section_size):
            yield self._cut(
                data[start : start + section_size + self.width - 1], offsets - start
            )

    def anchors(self, pieces: pa.Array, anchor_at: np.ndarray) -> np.ndarray:
        """Return the hash of each piece's anchor."""
        data, offsets = flatten_strings(pieces)
        return _hash_windows(
            sliding_uint64_view(data), offsets[:-1] + anchor_at, self.anchor_bytes
        )

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        uint64_view = sliding_uint64_view(data)
        num_windows = len(data) - self.width + 1
        # Also split runs of windows at the start of each text and just after its last window.
        forced_splits = np.zeros(num_windows + 1, bool)
        forced_splits[
            np.concatenate([offsets, offsets - self.width + 1]).clip(0, num_windows)
        ] = True
        run_starts, anchor_at = self._runs(uint64_view, forced_splits[:num_windows])
        routes = _hash_windows(uint64_view, anchor_at, self.anchor_bytes)
        is_boundary = run_start_mask(routes) | forced_splits[run_starts]
        starts = run_starts[is_boundary]
        routes = routes[is_boundary]

        rows = offsets.searchsorted(starts, "right") - 1
        window_counts = np.diff(starts, append=num_windows) * (
            starts + self.width <= offsets[rows + 1]
        )
        max_windows = 1 if self.singly else self.width
        run_idx, piece_idx = expand_run_indices(-(-window_counts // max_windows))
        run_offsets = piece_idx * max_windows
        starts = starts[run_idx] + run_offsets
        rows = rows[run_idx]
        routes = routes[run_idx]
        lengths = (
            np.minimum(window_counts[run_idx] - run_offsets, max_windows)
            + self.width
            - 1
        )
        anchor_at = anchor_at[run_starts.searchsorted(starts, "right") - 1]
        columns = {
            "row": rows,
            "start": (starts - offsets[rows]).astype(np.int32),
            "anchor_at": (anchor_at - starts).astype(np.min_scalar_type(self.width)),
            "piece": _extract_substrings(data, starts, lengths),
            "route": (
                _hash_windows(uint64_view, starts, self.width)
                if self.singly
                else routes
            ),
        }
        return pa.record_batch(columns)

    def _runs(
        self, uint64_view: np.ndarray, forced_splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the run starts (anchor changes or forced splits) and their anchor positions."""
        num_candidates = self.width - self.anchor_bytes + 1
        starts, anchors = [], []
        for offset in range(0, len(forced_splits), _SCAN_WINDOWS):
            splits = forced_splits[offset : offset + _SCAN_WINDOWS]
            chunk = uint64_view[offset : offset + len(splits) + self.width - 8].copy()
            minimizer_positions = _sliding_argmin(
                self._priorities(chunk), num_candidates
            )
            run_starts = np.flatnonzero(run_start_mask(minimizer_positions) | splits)
            starts.append(offset + run_starts)
            anchors.append(offset + minimizer_positions[run_starts])
        return np.concatenate(starts), np.concatenate(anchors)

    def _priorities(self, uint64_view: np.ndarray) -> np.ndarray:
        """Return the minimizer sort key of the substring at each position.

        Substrings whose smallest 8-byte gram is in the middle sort first, followed by those where
        it is at either end. Such substrings are well spaced, which yields fewer pieces (Groot
        Koerkamp, Liu and Pibiri, "The open-closed mod-minimizer algorithm", 2025).
        """
        loads = _load_offsets_and_multipliers(self.anchor_bytes)
        last_offset = self.anchor_bytes - 8
        tiers = np.full(last_offset + 1, 2 << 62, np.uint64)
        tiers[[0, last_offset]], tiers[last_offset // 2] = 1 << 62, 0
        gram_hashes = uint64_view * GOLDEN_RATIO_64
        min_positions = _sliding_argmin(gram_hashes, last_offset + 1)
        hashes = sum(
            uint64_view[offset : offset + len(min_positions)] * multiplier
            for offset, multiplier in loads
        )
        sort_keys = gram_hashes.take(min_positions) & ~_TIE_BITS | hashes >> np.uint64(
            16
        )
        return tiers.take(
            min_positions - np.arange(len(min_positions))
        ) | sort_keys >> np.uint64(2)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing only high bits."""
    minima = values & ~_LOW_BITS | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_BITS).view(np.int64)


def _load_offsets_and_multipliers(length: int) -> list[tuple[int, np.uint64]]:
    """Return the offsets of 8-byte loads covering ``length`` bytes, each with an odd multiplier."""
    offsets = [*range(0, length - 8, 8), length - 8]
    multipliers = mix(
        np.arange(1, len(offsets) + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)
    return list(zip(offsets, multipliers))


def _hash_windows(
    uint64_view: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    return mix(
        sum(
            uint64_view[starts + offset] * multiplier
            for offset, multiplier in _load_offsets_and_multipliers(length)
        )
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping spans of a buffer into an Arrow array."""
    max_length = int(lengths.max(initial=1))
    padded = np.concatenate([data, np.zeros(max_length, np.uint8)])
    records = np.ndarray(len(data), f"V{max_length}", padded, strides=(1,))[starts]
    # Each fixed-width record is a span followed by padding, so the even-indexed strings are spans.
    offsets = lengths_to_offsets(
        np.column_stack([lengths, max_length - lengths]).ravel()
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    interleaved = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers)
    return interleaved.take(np.arange(0, len(interleaved), 2))
