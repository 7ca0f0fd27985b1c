"""Build suffix arrays over shards of byte strings, and merge the shards.

A shard is a buffer of concatenated strings. A suffix stops at the end of its own string, and equal
suffixes sort by position, as if each string had a unique terminator.
"""

from __future__ import annotations

import numpy as np

from tillfeed.llm.arrays import LOW_BYTE_MASKS, run_start_mask, sliding_uint64_view

# Two ranks and a position are packed into 64 bits, so each refinement step is one integer sort.
_POSITION_BITS = np.uint64(21)
_POSITION_MASK = np.uint64((1 << 21) - 1)
MAX_SHARD_BYTES = (1 << 21) - 2
_INITIAL_DEPTH = 5


def compute_suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the length of the suffix at each position."""
    ends = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
    return ends - np.arange(len(ends), dtype=np.int32)


def build_suffix_array(data: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array using Larsson and Sadakane's prefix doubling.

    Suffixes that share their first ``depth`` bytes form a group. Each step sorts the members of
    non-singleton groups by the rank of the suffix ``depth`` bytes later, which doubles the depth.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    # A group's rank is its first slot, 1-based. The extra entry, 0, is the end-of-string sentinel.
    ranks = np.zeros(size + 1, np.uint32)
    slots = np.arange(size)

    prefix_lengths = np.minimum(suffix_lengths, _INITIAL_DEPTH)
    keys = (
        sliding_uint64_view(data)[:size] & LOW_BYTE_MASKS.take(prefix_lengths)
    ).byteswap()
    keys |= prefix_lengths.astype(np.uint64) << _POSITION_BITS
    keys |= slots.view(np.uint64)
    depth = _INITIAL_DEPTH
    while len(slots):
        keys.sort()
        suffixes = (keys & _POSITION_MASK).view(np.int64)
        keys >>= _POSITION_BITS
        is_group_start = run_start_mask(keys) | (keys & _POSITION_MASK == 0)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        suffix_array[slots] = suffixes
        ranks[suffixes] = group_ranks.astype(np.uint32)

        is_group_start[:-1] &= is_group_start[1:]
        unsorted = np.flatnonzero(~is_group_start)
        slots = slots.take(unsorted)
        suffixes = suffixes.take(unsorted)
        next_ranks = ranks.take(suffixes + depth, mode="clip") * (
            suffix_lengths.take(suffixes) > depth
        )
        keys = group_ranks.take(unsorted).view(np.uint64) << _POSITION_BITS
        keys |= next_ranks
        keys <<= _POSITION_BITS
        keys |= suffixes.view(np.uint64)
        depth *= 2
    return suffix_array


def compute_lcp(
    data: np.ndarray,
    offsets: np.ndarray,
    suffix_lengths: np.ndarray,
    suffix_array: np.ndarray,
    min_length: int = 1,
) -> np.ndarray:
    """Compute each suffix's longest common prefix (LCP) with its sorted predecessor (Kasai et al.).

    Lengths are in bytes and indexed by position. Advancing one byte along a string shortens the LCP
    by at most one, so comparison resumes from there. All strings are processed in lockstep.
    Suffixes shorter than ``min_length`` bytes are skipped and get 0.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    suffix_lengths = np.append(suffix_lengths, 0)
    uint64_view = sliding_uint64_view(data)
    lcp = np.zeros(size, np.int32)

    positions = offsets[:-1][np.diff(offsets) >= min_length]
    match_lengths = np.zeros(len(positions), np.int64)
    while len(positions):
        prev_positions = predecessors[positions]
        max_lengths = np.minimum(
            suffix_lengths[positions], suffix_lengths[prev_positions]
        )
        active = np.flatnonzero(match_lengths < max_lengths)
        while len(active):
            matched_bytes = match_lengths[active]
            diff_bits = (
                uint64_view[positions[active] + matched_bytes]
                ^ uint64_view[prev_positions[active] + matched_bytes]
            )
            matched_bytes += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            match_lengths[active] = matched_bytes
            active = active[(diff_bits == 0) & (matched_bytes < max_lengths[active])]
        lcp[positions] = match_lengths = np.minimum(match_lengths, max_lengths)
        has_next = suffix_lengths[positions] > min_length
        positions = positions[has_next] + 1
        match_lengths = np.maximum(match_lengths[has_next] - 1, 0)
    return lcp


def find_distinct_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the distinct ``width``-byte windows of a shard using its suffix array.

    Returns the positions of all windows in sorted order, the index in that list at which each
    distinct window begins, and the distinct windows themselves.
    """
    suffix_lengths = compute_suffix_lengths(offsets)
    suffix_array = build_suffix_array(data, suffix_lengths)
    lcp = compute_lcp(data, offsets, suffix_lengths, suffix_array, width)
    positions = suffix_array[suffix_lengths.take(suffix_array) >= width]
    group_starts = np.flatnonzero(lcp.take(positions) < width)
    windows = np.ndarray(max(len(data) - width + 1, 0), f"S{width}", data, strides=(1,))
    return positions, group_starts, windows[positions[group_starts]]


class MergedShards:
    """Tracks the sorted distinct windows of all merged shards and the minimum rank of each."""

    def __init__(self, width: int):
        self._windows = np.empty(0, f"S{width}")
        self._ranks = np.empty(0, np.int64)

    def merge(self, windows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Merge a shard using binary search and return the minimum rank of each of its windows.

        Shards must be merged in rank order.
        """
        insert_idx = self._windows.searchsorted(windows)
        seen = insert_idx < len(self._windows)
        seen[seen] = (
            self._windows.take(insert_idx[seen]) == windows[: np.count_nonzero(seen)]
        )
        min_ranks = ranks.copy()
        min_ranks[seen] = self._ranks[insert_idx[seen]]
        new_idx = np.flatnonzero(~seen)
        merge_order = np.insert(
            np.arange(len(self._ranks)), insert_idx[new_idx], len(self._ranks) + new_idx
        )
        self._windows = np.concatenate([self._windows, windows]).take(merge_order)
        self._ranks = np.concatenate([self._ranks, ranks]).take(merge_order)
        return min_ranks
