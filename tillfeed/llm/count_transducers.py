"""Executor-side operations on weighted acyclic automata that map phrases to their counts.

A *label* is a word followed by a space. A *path* is a group label followed by the labels of a
phrase, so paths have the same sort order as label sequences and as bytes. A *range* contains the
paths from one boundary path up to the next.

A transducer is serialized as its arcs in depth-first order: their labels, depths and weights. An
arc's weight is the count of the phrase ending at it. Concatenating serialized transducers gives
their union.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillfeed.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    flatten_strings,
    expand_run_indices,
)
from tillfeed.llm.automata import compose_final_weights, build_prefix_tree

TRANSDUCER_DDL = "range int, labels binary, depths binary, weights binary"
# Phrase delimiters: a phrase never spans one of these characters.
STOPS = b".,;:!?\n\x0b\x0c\r"

_SPACE, _STOP = ord(" "), ord("\n")
_SPELLING = bytes.maketrans(STOPS + b"\t", b"\n" * len(STOPS) + b" ").lower()
_NEXT_PHRASE = re.compile(rb"[ \n]+([^\n]*)")
_SNIPPET_BYTES = 128
# Maximum number of n-grams sorted at once.
_SHARD_WORDS = 1 << 19


def sample_paths(
    groups: pa.Array,
    texts: pa.Array,
    rate: float,
    max_words: int,
    rng: np.random.Generator,
) -> pa.Array:
    """Sample about ``rate`` paths per byte of text as candidate range boundaries."""
    data, offsets = flatten_strings(texts)
    positions = rng.integers(len(data), size=rng.poisson(len(data) * rate))
    labels = groups.take(offsets.searchsorted(positions, "right") - 1).to_pylist()
    paths = []
    for label, position in zip(labels, positions):
        snippet = (
            data[position : position + _SNIPPET_BYTES].tobytes().translate(_SPELLING)
        )
        if phrase := _NEXT_PHRASE.search(snippet):
            paths.append(
                label + b"".join(word + b" " for word in phrase[1].split()[:max_words])
            )
    return pa.array(paths, pa.binary())


def build_shard_transducers(
    groups: pa.Array, texts: pa.Array, boundaries: pa.Array, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield a phrase-count transducer per shard and range. Each text must end in a delimiter."""
    words, text_indices, remaining_words = _tokenize_words(texts)
    boundary_labels, boundary_lengths = _paths_to_labels(boundaries)
    alphabet, (word_ids, group_ids, boundary_ids) = _dictionary_encode_labels(
        words, groups, boundary_labels
    )
    boundary_paths = np.zeros((len(boundaries), 1 + max_words), np.int32)
    boundary_paths[expand_run_indices(boundary_lengths)] = boundary_ids
    word_ids = np.append(word_ids, np.zeros(max_words, np.int32))
    for start in range(0, len(words), _SHARD_WORDS):
        end = min(start + _SHARD_WORDS, len(words))
        # Shorter phrases are prefixes of the longest n-gram that starts at the same word.
        ngrams = [
            word_ids[start + n : end + n] * (remaining_words[start:end] > n)
            for n in range(max_words)
        ]
        paths = np.vstack(
            [
                boundary_paths,
                np.column_stack([group_ids[text_indices[start:end]], *ngrams]),
            ]
        )
        order = _argsort_paths(paths, len(alphabet))
        is_boundary = order < len(boundary_paths)
        yield _build_transducers(
            paths[order[~is_boundary]], np.cumsum(is_boundary)[~is_boundary], alphabet
        )


def merge_transducer_counts(
    transducers: Iterable[pa.RecordBatch],
    boundaries: Sequence[bytes],
    min_count: int,
    max_arcs: int,
) -> Iterator[pa.RecordBatch]:
    """Merge one range's transducers and yield each potentially frequent ``path`` and its ``count``.

    Prefixes of the range's ``boundaries`` also occur in other ranges, so they are emitted
    regardless of count. A range with more than ``max_arcs`` arcs is merged in chunks, in which
    case no paths are pruned.
    """
    buffered, n_arcs, threshold = [], 0, min_count
    for batch in transducers:
        if n_arcs > max_arcs:
            threshold = 1
            yield from _union_transducers(buffered, boundaries, threshold)
            buffered, n_arcs = [], 0
        buffered.append(batch)
        n_arcs += len(flatten_strings(batch["depths"])[0])
    yield from _union_transducers(buffered, boundaries, threshold)


def looked_up(parts: pa.Array, paths: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Look up the counts of ``parts`` by composing their acceptor with that of ``paths``.

    Both ``parts`` and ``paths`` must be sorted.
    """
    (part_labels, part_lengths), (path_labels, path_lengths) = _paths_to_labels(
        parts
    ), _paths_to_labels(paths)
    _, (part_ids, path_ids) = _dictionary_encode_labels(part_labels, path_labels)
    acceptor, final_states = build_prefix_tree(part_ids, part_lengths)
    return compose_final_weights(
        acceptor, build_prefix_tree(path_ids, path_lengths, counts)[0]
    )[final_states]


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each word's label, its text index, and the word count from it to the next delimiter."""
    data, offsets = flatten_strings(texts)
    data = np.frombuffer(bytearray(data).translate(_SPELLING), np.uint8)
    keep_mask = (data != _SPACE) & (data != _STOP)
    word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
    segment_lengths = np.diff(
        word_ends.searchsorted(np.flatnonzero(data == _STOP), "right"), prepend=0
    )
    remaining_words = np.repeat(
        np.cumsum(segment_lengths), segment_lengths
    ) - np.arange(len(word_ends))
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(word_ends.searchsorted(offsets))
    )
    data[word_ends], keep_mask[word_ends] = _SPACE, True
    return _split_labels(data[keep_mask]), text_indices, remaining_words


def _split_labels(data: np.ndarray) -> pa.Array:
    return to_binary_array(data, np.append(0, np.flatnonzero(data == _SPACE) + 1))


def _paths_to_labels(paths: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_strings(paths)
    return _split_labels(data), np.diff(
        np.flatnonzero(data == _SPACE).searchsorted(offsets)
    )


def _dictionary_encode_labels(*labels: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the arrays' shared sorted alphabet and each array as 1-based indices into it."""
    encoded = pa.concat_arrays(
        [array.cast(pa.binary()) for array in labels]
    ).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    ranks = np.empty(len(order), np.int32)
    ranks[order.to_numpy()] = np.arange(1, len(order) + 1)
    split_points = np.cumsum([len(array) for array in labels[:-1]])
    return encoded.dictionary.take(order), np.split(
        ranks[encoded.indices.to_numpy()], split_points
    )


def _argsort_paths(paths: np.ndarray, max_label_id: int) -> np.ndarray:
    """Return the stable sort order of the rows, packing as many labels as fit into each sort key."""
    bits = max_label_id.bit_length()
    keys = []
    for start in range(0, paths.shape[1], 63 // bits):
        key = np.zeros(len(paths), np.int64)
        for column in paths.T[start : start + 63 // bits]:
            key = key << bits | column
        keys.append(key)
    return np.lexsort(keys[::-1])


def _build_transducers(
    paths: np.ndarray, range_ids: np.ndarray, alphabet: pa.Array
) -> pa.RecordBatch:
    """Build one serialized transducer per range from sorted paths.

    Each path increments the arcs it shares with the previous path and creates arcs for the rest.
    """
    is_new_arc = run_start_mask(range_ids)
    range_starts = np.flatnonzero(is_new_arc)
    weights = np.zeros(paths.shape, np.uint32)
    for depth, labels in enumerate(paths.T):
        is_new_arc |= run_start_mask(labels)
        arc_starts = np.flatnonzero(is_new_arc)
        weights[arc_starts, depth] = np.diff(arc_starts, append=len(paths))
    arcs = np.flatnonzero((weights > 0) & (paths > 0))
    arc_offsets = np.append(arcs.searchsorted(range_starts * paths.shape[1]), len(arcs))
    label_bytes, label_offsets = flatten_strings(alphabet.take(paths.ravel()[arcs] - 1))
    columns = {
        "range": range_ids[range_starts].astype(np.int32),
        "labels": to_binary_array(label_bytes, label_offsets[arc_offsets]),
        "depths": to_binary_array(
            (arcs % paths.shape[1]).astype(np.uint8), arc_offsets
        ),
        "weights": to_binary_array(weights.ravel()[arcs], arc_offsets),
    }
    return pa.record_batch(columns)


def _union_transducers(
    transducers: list[pa.RecordBatch], boundaries: Sequence[bytes], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Merge arcs with equal labels level by level, summing weights and pruning infrequent paths."""

    def concat_column(name: str, boundary_values: np.ndarray) -> np.ndarray:
        columns = (
            flatten_strings(batch[name])[0].view(boundary_values.dtype)
            for batch in transducers
        )
        return np.concatenate([boundary_values, *columns])

    _, boundary_depths = expand_run_indices(
        np.array([boundary.count(b" ") for boundary in boundaries], np.int64)
    )
    labels = _split_labels(
        concat_column("labels", np.frombuffer(b"".join(boundaries), np.uint8))
    )
    depths = concat_column("depths", boundary_depths.astype(np.uint8))
    weights = concat_column("weights", np.zeros(len(boundary_depths), np.uint32))

    # The previous level's arcs, their merged target states (-1 if pruned), and those states' paths.
    parent_arcs = np.array([-1])
    states = np.array([0])
    paths = pa.array([b""])
    for depth in range(int(depths.max()) + 1):
        level_arcs = np.flatnonzero(depths == depth)
        source_states = np.repeat(
            states,
            np.diff(level_arcs.searchsorted(parent_arcs), append=len(level_arcs)),
        )
        active = np.flatnonzero(source_states >= 0)
        if not len(active):
            return
        arcs = level_arcs[active]
        encoded = labels.take(arcs).dictionary_encode()
        n_labels = len(encoded.dictionary)
        arc_keys = source_states[active] * n_labels + encoded.indices.to_numpy()
        arc_keys, merged_ids = np.unique(arc_keys, return_inverse=True)
        counts = np.bincount(merged_ids, weights[arcs]).astype(np.int64)
        keep_mask = counts >= min_count
        keep_mask[merged_ids[arcs < len(boundary_depths)]] = True

        prefix_ids, label_ids = np.divmod(arc_keys[keep_mask], n_labels)
        paths = pc.binary_join_element_wise(
            paths.take(prefix_ids), encoded.dictionary.take(label_ids), b""
        )
        yield pa.record_batch({"path": paths, "count": counts[keep_mask]})
        parent_arcs = level_arcs
        states = np.full(len(level_arcs), -1)
        states[active] = np.where(keep_mask, lengths_to_offsets(keep_mask)[:-1], -1)[
            merged_ids
        ]
