"""A second-order factorization machine for two classes (Rendle, "Factorization machines", 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillfeed.llm.arrays import lengths_to_offsets, logistic, expand_run_indices

# Term values are quantized to one byte, as multiples of this step.
_QUANTIZATION_STEP = np.float32(1 / 32)
_BATCH_ROWS = 256
_LEARNING_RATE = 0.05
_WEIGHT_PENALTY = 0.1
_FACTOR_PENALTY = 1.0
# Additive smoothing: the number of label-neutral occurrences added to each term's count.
_SMOOTHING_PSEUDOCOUNT = 10
# Weight scale of a term that is not associated with either label on its own.
_MIN_WEIGHT_SCALE = 0.1


class SparseRows(NamedTuple):
    """Each row's distinct ``terms`` and their ``quantize_term_counts`` levels, in row-major order."""

    lengths: np.ndarray
    terms: np.ndarray
    levels: np.ndarray


def quantize_term_counts(counts: np.ndarray) -> np.ndarray:
    """Scale term counts sublinearly (one occurrence has value 1) and quantize them to one byte."""
    return np.rint(np.log2(1 + np.log2(1 + counts)) / _QUANTIZATION_STEP).astype(
        np.uint8
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """A model where two terms' interaction weight is the dot product of their ``factors`` columns."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        n_rows = len(rows.lengths)
        values = rows.levels * _QUANTIZATION_STEP
        row_indices = np.repeat(np.arange(n_rows), rows.lengths)
        linear = np.bincount(row_indices, values * self.weights[rows.terms], n_rows)
        pairwise = _sum_pairwise_interactions(
            row_indices, values, self.factors.take(rows.terms, 1), n_rows
        )[0]
        return logistic(self.bias + linear + pairwise)


@dataclass(frozen=True)
class PackedFactorizationMachine:
    """A compact model in which all terms with zero weight and factors share one column of zeros."""

    # Maps each term to its column in ``machine``.
    columns: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def of(cls, model: FactorizationMachine) -> PackedFactorizationMachine:
        is_fitted = (model.weights != 0) | model.factors.any(axis=0)
        weights = np.pad(model.weights[is_fitted], (1, 0))
        factors = np.pad(model.factors.compress(is_fitted, axis=1), ((0, 0), (1, 0)))
        columns = is_fitted.cumsum(dtype=np.int32) * is_fitted
        return cls(columns, FactorizationMachine(model.bias, weights, factors))

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return exactly the same probabilities as the unpacked model."""
        return self.machine.probabilities(rows._replace(terms=self.columns[rows.terms]))


def fit_factorization_machine(
    examples: SparseRows,
    labels: np.ndarray,
    n_terms: int,
    rank: int,
    steps: int,
    dropout: float,
) -> FactorizationMachine:
    """Minimize the regularized logistic loss with Adam, on mini-batches drawn with a fixed seed.

    Every term in ``examples`` is fitted; all other term ids below ``n_terms`` get zeros. Most terms
    are uninformative, so the penalties encourage sparsity: L1 on weights, in units of
    ``_compute_weight_scales``, and group lasso on each term's factors. A fraction ``dropout`` of
    the terms is masked at each step to prevent co-adaptation of terms that often occur together.
    """
    rng = np.random.default_rng(0)
    n_rows = len(labels)
    row_offsets = lengths_to_offsets(examples.lengths)
    doc_freqs = np.bincount(examples.terms, None, n_terms)
    positive_freqs = np.bincount(
        examples.terms[np.repeat(labels == 1, examples.lengths)], None, n_terms
    )
    seen_terms, compact_ids = _compact_indices(doc_freqs)
    doc_freqs, scales = doc_freqs[seen_terms], _compute_weight_scales(
        doc_freqs[seen_terms], positive_freqs[seen_terms]
    )

    bias = np.log([(labels.sum() + 1) / (n_rows - labels.sum() + 2)])
    weights = np.zeros(len(seen_terms), np.float32)
    factors = 0.05 * rng.standard_normal((rank, len(seen_terms)), np.float32)
    parameters = (bias, weights, *factors)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )

    for step in range(1, steps + 1 if n_rows else 0):
        batch = rng.integers(n_rows, size=_BATCH_ROWS)
        row_indices, positions = expand_run_indices(examples.lengths[batch])
        retained = np.flatnonzero(rng.random(len(row_indices), np.float32) >= dropout)
        row_indices = row_indices[retained]
        entries = row_offsets[batch][row_indices] + positions[retained]
        terms = compact_ids[examples.terms[entries]]
        values = examples.levels[entries] * _QUANTIZATION_STEP
        batch_freqs = np.bincount(terms, None, len(seen_terms))
        batch_terms, columns = _compact_indices(batch_freqs)
        columns = columns[terms]

        scaled_values = values * scales[terms]
        linear = np.bincount(row_indices, scaled_values * weights[terms], _BATCH_ROWS)
        pairwise, normalized, factor_sums = _sum_pairwise_interactions(
            row_indices, values, factors.take(terms, 1), _BATCH_ROWS
        )
        errors = (logistic(bias + linear + pairwise) - labels[batch]) / _BATCH_ROWS
        entry_errors = errors[row_indices] * normalized
        # Only the batch's factors are updated, so a term's penalty is split across its occurrences.
        penalty_fractions = batch_freqs[batch_terms] / (
            doc_freqs[batch_terms] * _BATCH_ROWS * (1 - dropout)
        )
        factor_norms = np.linalg.norm(factors.take(batch_terms, 1), axis=0) + 1e-3
        decay = _FACTOR_PENALTY * penalty_fractions / factor_norms - np.bincount(
            columns, entry_errors * normalized
        )
        term_grads = np.bincount(
            terms, errors[row_indices] * scaled_values, len(seen_terms)
        ).astype(np.float32)
        gradients = [
            (..., errors.sum()),
            (..., term_grads + _WEIGHT_PENALTY / n_rows * np.sign(weights)),
        ]
        for factor, factor_sum in zip(factors, factor_sums):
            term_grads = (
                np.bincount(columns, entry_errors * factor_sum[row_indices])
                + decay * factor[batch_terms]
            )
            gradients.append((batch_terms, term_grads.astype(np.float32)))

        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, (index, gradient), m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m[index] = m_t = 0.9 * m[index] + 0.1 * gradient
            v[index] = v_t = 0.999 * v[index] + 0.001 * gradient**2
            param[index] -= step_size * m_t / (np.sqrt(v_t) + 1e-8)

    coefficients = np.zeros((1 + rank, n_terms), np.float32)
    coefficients[0, seen_terms], coefficients[1:, seen_terms] = (
        weights * scales,
        factors,
    )
    return FactorizationMachine(float(bias[0]), coefficients[0], coefficients[1:])


def _compact_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices with a positive count and a lookup table mapping them to consecutive ids."""
    nonzero = np.flatnonzero(counts > 0)
    compact_ids = np.empty(len(counts), np.intp)
    compact_ids[nonzero] = np.arange(len(nonzero))
    return nonzero, compact_ids


def _compute_weight_scales(
    doc_freqs: np.ndarray, positive_freqs: np.ndarray
) -> np.ndarray:
    """Compute per-term weight scales, so terms associated with one label are regularized less.

    With a uniform penalty, weight would be spread over a text's many uninformative terms. The
    scale uses the squared log-count ratio of Wang and Manning, "Baselines and bigrams", 2012.
    """
    positive_rate = (positive_freqs.sum() + 1) / (doc_freqs.sum() + 2)
    smoothed_positive = positive_freqs / positive_rate + _SMOOTHING_PSEUDOCOUNT
    smoothed_negative = (doc_freqs - positive_freqs) / (
        1 - positive_rate
    ) + _SMOOTHING_PSEUDOCOUNT
    return np.hypot(
        np.log(smoothed_positive / smoothed_negative) ** 2, _MIN_WEIGHT_SCALE
    ).astype(np.float32)


def _sum_pairwise_interactions(
    row_indices: np.ndarray, values: np.ndarray, factors: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Sum each row's pairwise term interactions in linear time.

    Also returns the normalized values and per-row factor sums, which the gradient needs. Each entry
    has a row index, a value and a column of ``factors``. Rows are L2-normalized first; otherwise
    the sum would grow quadratically with text length.
    """
    normalized = (
        values
        / np.sqrt(np.bincount(row_indices, values**2, n_rows).clip(1))[row_indices]
    )
    factor_sums = np.zeros((len(factors), n_rows))
    for factor_sum, factor in zip(factor_sums, factors):
        factor_sum += np.bincount(row_indices, normalized * factor, n_rows)
    self_interactions = np.bincount(
        row_indices, normalized**2 * np.einsum("fe,fe->e", factors, factors), n_rows
    )
    return (sum(factor_sums**2) - self_interactions) / 2, normalized, factor_sums
