"""Find word pairs at edit distance 1 by composing an acceptor, an edit transducer and the acceptor.

The transducer copies a prefix, substitutes, deletes or inserts one letter, and copies the rest. It
edits only at the first position where the two words differ, so each pair has exactly one path, even
within a run of repeated letters. The composition is traversed breadth-first from its initial
states, processing all paths of the same length together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillfeed.llm.automata import Automaton

_NO_LETTER = -1


class _PathState(NamedTuple):
    """A batch of acceptor paths: each path's current state and the sum of its arc offsets."""

    states: np.ndarray
    numbers: np.ndarray

    def take(self, indices: np.ndarray) -> _PathState:
        return _PathState(self.states[indices], self.numbers[indices])

    def follow(
        self, acceptor: Automaton, indices: np.ndarray, arcs: np.ndarray
    ) -> _PathState:
        return _PathState(
            acceptor.targets[arcs], self.numbers[indices] + acceptor.offsets[arcs]
        )


class _EditedPaths(NamedTuple):
    """Paths of the composition after their edit, each with the letter that is disallowed next."""

    left: _PathState
    right: _PathState
    barred: np.ndarray


def find_one_edit_pairs(acceptor: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Return the path ids of all ordered pairs of paths that are exactly one edit apart.

    A path's first label only selects an initial state, and is the same for both paths in a pair.
    """
    root = _PathState(np.zeros(1, np.int64), np.zeros(1, np.int64))
    # Before the edit, both copies of the acceptor are in the same state.
    unedited = root.follow(acceptor, *acceptor.arcs_from(root.states))
    empty = np.zeros(0, np.int64)
    edited = _EditedPaths(root.take(empty), root.take(empty), empty)
    left_ids, right_ids = [empty], [empty]
    while len(unedited.states) or len(edited.barred):
        path_indices, arcs = acceptor.arcs_from(unedited.states)
        source_paths = unedited.take(path_indices)
        letters = acceptor.labels[arcs]
        unedited = unedited.follow(acceptor, path_indices, arcs)
        deletions = _EditedPaths(unedited, source_paths, letters)
        insertions = _EditedPaths(source_paths, unedited, letters)
        edited = _concat_edited_paths(
            _advance_matching_letter(acceptor, edited),
            _replace(acceptor, deletions),
            deletions,
            insertions,
        )
        is_accepted = (
            acceptor.weights[edited.left.states] * acceptor.weights[edited.right.states]
            > 0
        )
        left_ids.append(edited.left.numbers[is_accepted])
        right_ids.append(edited.right.numbers[is_accepted])
    return np.concatenate(left_ids), np.concatenate(right_ids)


def _advance_matching_letter(acceptor: Automaton, paths: _EditedPaths) -> _EditedPaths:
    """Advance each path by consuming the same letter on both sides."""
    path_indices, left_arcs = acceptor.arcs_from(paths.left.states)
    is_allowed = acceptor.labels[left_arcs] != paths.barred[path_indices]
    path_indices = path_indices[is_allowed]
    left_arcs = left_arcs[is_allowed]
    matched, right_arcs = acceptor.arcs_on(
        paths.right.states[path_indices], acceptor.labels[left_arcs]
    )
    return _EditedPaths(
        paths.left.follow(acceptor, path_indices[matched], left_arcs[matched]),
        paths.right.follow(acceptor, path_indices[matched], right_arcs),
        np.full(len(matched), _NO_LETTER),
    )


def _replace(acceptor: Automaton, deletions: _EditedPaths) -> _EditedPaths:
    """Turn deletions into substitutions by consuming a different letter on the right side."""
    path_indices, arcs = acceptor.arcs_from(deletions.right.states)
    is_different = acceptor.labels[arcs] != deletions.barred[path_indices]
    right = deletions.right.follow(
        acceptor, path_indices[is_different], arcs[is_different]
    )
    return _EditedPaths(
        deletions.left.take(path_indices[is_different]),
        right,
        np.full(is_different.sum(), _NO_LETTER),
    )


def _concat_edited_paths(*batches: _EditedPaths) -> _EditedPaths:
    left_paths, right_paths, disallowed_letters = zip(*batches)
    left, right = (
        _PathState(*map(np.concatenate, zip(*paths)))
        for paths in (left_paths, right_paths)
    )
    return _EditedPaths(left, right, np.concatenate(disallowed_letters))
