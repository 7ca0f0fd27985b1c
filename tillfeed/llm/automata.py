"""Deterministic acyclic automata over integer labels, held in arrays inside one task."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillfeed.llm.arrays import to_binary_array, lengths_to_offsets, expand_run_indices

_LABEL_BITS = 32


@dataclass(frozen=True)
class Automaton:
    """Arcs are sorted by source and label, and state 0 is the initial one."""

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    # Along a path these add up to its number among the sorted paths.
    offsets: np.ndarray
    # Per state, the weight of the paths that end there; 0 where none does.
    weights: np.ndarray

    @cached_property
    def _first_arcs(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bincount(self.sources, minlength=len(self.weights))
        )

    @cached_property
    def _keys(self) -> np.ndarray:
        return np.append(
            self.sources << _LABEL_BITS | self.labels, np.iinfo(np.int64).max
        )

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every arc that leaves one of ``states``, that state's place and the arc."""
        firsts = self._first_arcs[states]
        owners, places = expand_run_indices(self._first_arcs[states + 1] - firsts)
        return owners, firsts[owners] + places

    def arcs_on(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The places of the states that have an arc with their label, and those arcs."""
        wanted = states << _LABEL_BITS | labels
        arcs = self._keys.searchsorted(wanted)
        found = np.flatnonzero(self._keys[arcs] == wanted)
        return found, arcs[found]


def build_prefix_tree(
    labels: np.ndarray, lengths: np.ndarray, weights: np.ndarray | int = 1
) -> tuple[Automaton, np.ndarray]:
    """The prefix tree of sorted paths that lie end to end, and the state in which each ends.

    Each path follows the one before it as far as they agree, and adds arcs for its other labels.
    """
    starts = lengths_to_offsets(lengths)
    shared = np.minimum(lengths, np.append(0, lengths[:-1]))
    paths, depths = expand_run_indices(shared)
    differ = labels[starts[paths] + depths] != labels[starts[paths - 1] + depths]
    np.minimum.at(shared, paths[differ], depths[differ])

    paths, places = expand_run_indices(lengths - shared)
    depths = shared[paths] + places
    arc_labels = labels[starts[paths] + depths].astype(np.int64)
    # Arc n leads to state n + 1, and leaves the state that was added last at the depth above.
    keys = depths * len(depths) + np.arange(len(depths))
    by_depth = np.argsort(keys)
    above = by_depth[keys[by_depth].searchsorted(keys - len(depths)) - 1]
    sources = np.where(depths > 0, above + 1, 0)
    offsets = paths - np.append(0, paths)[sources]

    ends = np.cumsum(lengths - shared)
    final_weights = np.zeros(len(paths) + 1, np.int64)
    final_weights[ends] = weights
    order = np.argsort(sources << _LABEL_BITS | arc_labels)
    tree = Automaton(
        sources[order], arc_labels[order], order + 1, offsets[order], final_weights
    )
    return tree, ends


def minimise_prefix_tree(tree: Automaton) -> Automaton:
    """The smallest automaton with the paths and weights of a prefix tree of distinct paths.

    States are merged height by height, from the leaves up (Revuz, "Minimisation of acyclic
    deterministic automata in linear time", 1992).
    """
    states = np.arange(len(tree.weights))
    stand_ins = states.copy()
    parents = np.zeros_like(states)
    parents[tree.targets] = tree.sources
    waiting = np.bincount(tree.sources, minlength=len(states))
    level = np.flatnonzero(waiting == 0)
    while len(level):
        owners, arcs = tree.arcs_from(level)
        bounds = lengths_to_offsets(np.bincount(owners, minlength=len(level)))
        steps = stand_ins[tree.targets[arcs]] << _LABEL_BITS | tree.labels[arcs]
        described = np.insert(steps, bounds[:-1], tree.weights[level])
        signatures = to_binary_array(described, bounds + np.arange(len(bounds)))
        kinds = signatures.dictionary_encode().indices.to_numpy()
        stand_ins[level] = level[np.unique(kinds, return_index=True)[1]][kinds]
        above = parents[level[level > 0]]
        np.subtract.at(waiting, above, 1)
        level = np.unique(above[waiting[above] == 0])

    stays = stand_ins == states
    numbers = (np.cumsum(stays) - 1)[stand_ins]
    arcs = stays[tree.sources]
    sources = numbers[tree.sources[arcs]]
    targets = numbers[tree.targets[arcs]]
    return Automaton(
        sources, tree.labels[arcs], targets, tree.offsets[arcs], tree.weights[stays]
    )


def compose_final_weights(tree: Automaton, other: Automaton) -> np.ndarray:
    """For each state of a prefix tree, its final weight in the composition with ``other``."""
    weights = np.zeros_like(tree.weights)
    mine = theirs = np.zeros(1, np.int64)
    while len(mine):
        weights[mine] = tree.weights[mine] * other.weights[theirs]
        owners, arcs = tree.arcs_from(mine)
        found, matching = other.arcs_on(theirs[owners], tree.labels[arcs])
        mine = tree.targets[arcs[found]]
        theirs = other.targets[matching]
    return weights
