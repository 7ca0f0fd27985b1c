"""Exchange clustering of a bigram table (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998)."""

from __future__ import annotations

import numpy as np


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> tuple[np.ndarray, ...]:
    """Cluster the units of a square bigram count matrix; return assignments and class pair counts.

    In descending order of frequency, each unit moves to the class that maximizes the likelihood of
    the class bigram model. This repeats until no unit moves or ``max_sweeps`` is reached. Class 0
    is reserved for unit 0, the text boundary.
    """
    unit_counts = bigrams.sum(axis=1)
    movable_units = 1 + np.argsort(-unit_counts[1:], kind="stable")
    assignments = np.zeros(len(bigrams), np.int64)
    assignments[movable_units] = 1 + np.arange(len(movable_units)) % (n_classes - 1)
    one_hot = np.eye(n_classes)[assignments]
    pair_counts = one_hot.T @ bigrams @ one_hot
    class_counts = unit_counts @ one_hot

    for _ in range(max_sweeps):
        previous_assignments = assignments.copy()
        for unit in movable_units[unit_counts[movable_units] > 0]:
            current_class = assignments[unit]
            self_count = bigrams[unit, unit]
            next_counts = np.bincount(assignments, bigrams[unit], n_classes)
            prev_counts = np.bincount(assignments, bigrams[:, unit], n_classes)
            next_counts[current_class] -= self_count
            prev_counts[current_class] -= self_count
            _update_pair_counts(
                pair_counts, current_class, -next_counts, -prev_counts, -self_count
            )
            class_counts[current_class] -= unit_counts[unit]

            gains = _compute_pair_gains(
                pair_counts, next_counts, prev_counts, self_count
            )
            gains -= 2 * (
                _n_log_n(class_counts + unit_counts[unit]) - _n_log_n(class_counts)
            )
            assignments[unit] = best_class = 1 + np.argmax(gains[1:])
            _update_pair_counts(
                pair_counts, best_class, next_counts, prev_counts, self_count
            )
            class_counts[best_class] += unit_counts[unit]
        if (assignments == previous_assignments).all():
            break
    return assignments, pair_counts


def run_batch_exchange_step(
    pair_counts: np.ndarray, context_counts: np.ndarray, assignments: np.ndarray
) -> np.ndarray:
    """Run one exchange step for a batch of words, scoring each with all other assignments fixed.

    ``context_counts`` holds each word's counts of preceding classes, then of following classes. A
    move must improve the log-likelihood by more than the cost of encoding the new class; otherwise
    a word seen only once would be reassigned based on noise.
    """
    class_counts = pair_counts.sum(axis=1)
    class_priors = (class_counts + 1) / (class_counts + 1).sum()
    context_probs = (
        np.hstack([pair_counts.T, pair_counts]) + np.tile(class_priors, 2)
    ) / (class_counts + 1)[:, None]
    log_likelihoods = context_counts @ np.log(context_probs).T
    log_likelihoods[np.arange(len(assignments)), assignments] += np.log(
        len(pair_counts)
    )
    return np.where(assignments == 0, 0, 1 + log_likelihoods[:, 1:].argmax(axis=1))


def _update_pair_counts(
    pair_counts: np.ndarray,
    class_id: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> None:
    pair_counts[class_id] += next_counts
    pair_counts[:, class_id] += prev_counts
    pair_counts[class_id, class_id] += self_count


def _compute_pair_gains(
    pair_counts: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return, per class, the increase in the sum of n log n over class pairs if a unit joins it."""
    baseline = _n_log_n(pair_counts)
    row_gains = _n_log_n(pair_counts + next_counts) - baseline
    column_gains = _n_log_n(pair_counts + prev_counts[:, None]) - baseline
    diagonal_gains = (
        _n_log_n(pair_counts.diagonal() + next_counts + prev_counts + self_count)
        - baseline.diagonal()
    )
    off_diagonal_gains = (
        row_gains.sum(axis=1)
        + column_gains.sum(axis=0)
        - (row_gains + column_gains).diagonal()
    )
    return off_diagonal_gains + diagonal_gains


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
