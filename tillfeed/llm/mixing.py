"""Fit document sampling rates so that each domain's expected token count matches its target weight.

A document with ``t`` tokens, posteriors ``p`` and rate ``r`` contributes ``r t p[d]`` expected
tokens to domain ``d``. Rates are fitted by accelerated projected gradient descent on the squared
residuals between those totals and the targets. Each step updates a rate by the dot product of its
posteriors and one small vector, so tasks replay the steps instead of storing rates, and each step
needs only one aggregation.

Sources can have targets in the same fit. A source is treated as a domain with 0/1 membership.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.constants import typed_literal
from tillfeed.llm.corpus import bind, temp_column_name, stored

_COPIES_PER_BATCH = 1024

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates as a function of posteriors, with the resulting tokens per domain."""

    first_rate: float
    max_rate: float
    # Sources that have targets. They come after the domains in the step and token vectors.
    sources: tuple[str, ...] = ()
    steps: tuple[np.ndarray, ...] = ()
    target_tokens: tuple[float, ...] = ()
    expected_tokens: tuple[float, ...] = ()
    # Domains and sources whose targets the fitted rates do not meet.
    missed: tuple[str, ...] = ()

    def belonging(self) -> Column:
        """Return a row's membership vector: domain posteriors, then an indicator per source."""
        source_indicators = (
            _source().eqNullSafe(name).cast("double") for name in self.sources
        )
        return F.concat("posteriors", F.array(*source_indicators).cast("array<double>"))

    def rate(self) -> Column:
        """Return the sampling rate for a row's ``posteriors`` and ``source``."""
        return bind(self.belonging(), self._replayed)

    def _replayed(self, membership: Column) -> Column:
        def apply_step(state: Column, step: Column) -> Column:
            updates = F.zip_with(
                membership, step.gaps, lambda weight, residual: weight * residual
            )
            lookahead = state.rate + step.momentum * (state.rate - state.previous)
            updated_rate = F.aggregate(updates, lookahead, lambda acc, x: acc + x)
            clipped_rate = F.least(
                F.greatest(updated_rate, F.lit(0.0)), F.lit(float(self.max_rate))
            )
            return F.struct(clipped_rate.alias("rate"), state.rate.alias("previous"))

        steps = [
            {"momentum": _momentum(i), "gaps": list(s)}
            for i, s in enumerate(self.steps)
        ]
        history = typed_literal(
            steps, "array<struct<momentum: double, gaps: array<double>>>"
        )
        initial_state = F.struct(
            *(F.lit(self.first_rate).alias(name) for name in ("rate", "previous"))
        )
        return F.aggregate(history, initial_state, apply_step).rate


def fit_mixture(
    memberships_df: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    source_shares: Mapping[str, float] | None = None,
    volume: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit nonnegative sampling rates to rows with ``n_tokens`` and ``posteriors`` over ``domains``.

    The token budget is ``volume`` times the input's token count, split across the domains in
    proportion to ``weights``. Each ``source`` in ``source_shares`` targets that share of the budget.

    Fitting stops when every total is within ``tolerance`` times the budget of its target, or when
    the totals converge, so infeasible targets get the closest achievable totals. Targets still
    unmet at that point, or after ``max_steps``, are logged and listed in ``missed``, as is any
    weighted domain that is not in ``domains``. If there are no tokens or no weighted domains, all
    rates equal ``volume``. Every step scans ``memberships_df``, so pass a materialized DataFrame.
    """
    domain_weights = np.array([weights.get(domain, 0.0) for domain in domains], float)
    source_targets = source_shares or {}
    if (
        min([*domain_weights, *source_targets.values(), volume]) < 0
        or volume > max_rate
    ):
        raise ValueError(
            "weights must not be negative, and volume must be from 0 to max_rate"
        )
    mixture = Mixture(float(volume), max_rate, tuple(source_targets))
    target_names = [*domains, *source_targets]
    input_tokens = (
        _tokens(memberships_df, mixture, F.lit(1.0), len(target_names))
        if domain_weights.any()
        else np.zeros(0)
    )
    missed = list(source_targets)
    if input_tokens.any():
        token_budget = volume * input_tokens[: len(domains)].sum()
        targets = token_budget * np.append(
            domain_weights / domain_weights.sum(), list(source_targets.values())
        )
        mixture = _run_gradient_descent(
            mixture,
            memberships_df,
            input_tokens,
            targets,
            tolerance * token_budget,
            max_steps,
        )
        abs_errors = np.abs(mixture.expected_tokens - targets)
        missed = [
            name
            for name, error in zip(target_names, abs_errors)
            if error > tolerance * token_budget
        ]
    missed += [
        domain for domain, weight in weights.items() if weight and domain not in domains
    ]
    if missed:
        _log.warning("the mixture misses the targets of %s", ", ".join(missed))
    return replace(mixture, missed=tuple(missed))


def cap_source_shares(memberships_df: DataFrame, max_share: float) -> dict[str, float]:
    """Return ``source_shares`` that cap each source's share of the tokens at ``max_share``.

    With few sources, the cap is raised to twice an even share. Rows with a null source count as one
    source but get no target. Only sources over the cap are collected to the driver, and there are
    fewer than 1 / ``max_share`` of those.
    """
    by_source = memberships_df.filter(F.col("n_tokens") > 0).groupBy(
        _source().alias("source")
    )
    source_tokens_df = stored(by_source.agg(F.sum("n_tokens").alias("tokens")))
    n_sources, total_tokens = source_tokens_df.agg(
        F.count("*"), F.sum("tokens")
    ).first()
    share_cap = max(max_share, 2 / max(n_sources, 1))
    over_cap_df = source_tokens_df.filter(
        F.col("tokens") > share_cap * (total_tokens or 0)
    ).dropna()
    return {row.source: share_cap for row in sorted(over_cap_df.collect())}


def _run_gradient_descent(
    mixture: Mixture,
    memberships_df: DataFrame,
    input_tokens: np.ndarray,
    targets: np.ndarray,
    abs_tolerance: float,
    max_steps: int,
) -> Mixture:
    # Totals are linear in the rates, so a full step is stable when residuals are weighted by
    # 1 / input_tokens. Halve it when a token counts toward a source as well as its domains.
    step_sizes = (0.5 if mixture.sources else 1) / np.maximum(input_tokens, 1)
    totals = prev_totals = mixture.first_rate * input_tokens
    while (
        len(mixture.steps) < max_steps
        and np.abs(totals - targets).max() > abs_tolerance
    ):
        lookahead = totals + _momentum(len(mixture.steps)) * (totals - prev_totals)
        mixture = replace(
            mixture, steps=(*mixture.steps, (targets - lookahead) * step_sizes)
        )
        prev_totals = totals
        totals = _tokens(memberships_df, mixture, mixture.rate(), len(targets))
        if (
            np.abs(totals - prev_totals).max() + np.abs(totals - lookahead).max()
            < abs_tolerance / 10
        ):
            break
    return replace(mixture, target_tokens=tuple(targets), expected_tokens=tuple(totals))


def with_sampling_rates(
    memberships_df: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``rate`` and ``copies``, the stochastically rounded rate.

    Rounding uses a hash of ``seed``, ``doc_id`` and ``n_tokens``, so it is deterministic across
    reruns, task retries and duplicate rows. Null and empty texts contribute no tokens and keep the
    initial rate.
    """
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "n_tokens")
    uniform = F.shiftrightunsigned(row_hash, 11) / 2.0**53
    rate = F.when(F.col("n_tokens") > 0, mixture.rate()).otherwise(mixture.first_rate)
    rates_df = memberships_df.withColumn("rate", rate)
    return rates_df.withColumn("copies", F.floor(F.col("rate") + uniform))


def repeat_rows(rates_df: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times, dropping rows with zero."""
    index_col = temp_column_name()
    n_copies = F.col("copies")
    # Explode in two stages to avoid building one huge array for a row with a high rate.
    batch_starts = F.when(
        n_copies > 0, F.sequence(F.lit(1), n_copies, F.lit(_COPIES_PER_BATCH))
    )
    copy_indices = F.sequence(
        index_col, F.least(F.col(index_col) + _COPIES_PER_BATCH - 1, n_copies)
    )
    return (
        rates_df.withColumn(index_col, F.explode(batch_starts))
        .withColumn(index_col, F.explode(copy_indices))
        .drop(index_col)
    )


def _momentum(step: int) -> float:
    return step / (step + 3)


def _source() -> Column:
    return F.col("source").cast("string")


def _tokens(
    memberships_df: DataFrame, mixture: Mixture, rate: Column, n_targets: int
) -> np.ndarray:
    expected_tokens = (rate * F.col("n_tokens")).alias("tokens")
    tokens_df = memberships_df.select(
        expected_tokens, mixture.belonging().alias("belonging")
    )
    sum_exprs = [
        F.sum(F.col("tokens") * F.col("belonging")[i]) for i in range(n_targets)
    ]
    return np.array([total or 0.0 for total in tokens_df.agg(*sum_exprs).first()])
