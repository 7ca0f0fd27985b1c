"""Interpretable quality rules, learned by sequential covering in native Spark.

As in Cohen's "Fast effective rule induction" (1995), a rule is grown on two thirds of the examples
that no earlier rule covers, one threshold at a time, and pruned on the other third. Each step is a
single aggregation over all labelled rows that returns a histogram of bounded size.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillfeed.llm.corpus import stored
from tillfeed.llm.labels import clean_binary_labels
from tillfeed.llm.text_statistics import MEASURES

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_PRUNING_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. A text that matches no rule is kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` expression giving the SQL text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _rule_to_predicate(rule), " AND ".join(map(str, rule))
            )
        return case_expr


class _RuleCoverage(NamedTuple):
    """Counts of the bad and good examples a rule covers in the growing and pruning sets."""

    bad: int = 0
    good: int = 0
    pruning_bad: int = 0
    pruning_good: int = 0


def apply_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``failed_rule`` and ``kept`` to the output of ``with_statistics``.

    The fixed base rules reject texts that are very short or mostly repetition, including null and
    empty texts. A text is kept if it passes both the base rules and the learned rules.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    result_columns = {
        "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        "failed_rule": rules.first_match(),
    }
    is_kept = ~F.col("base_failed") & F.col("failed_rule").isNull()
    return stats_df.withColumns(result_columns).withColumn("kept", is_kept)


def learn_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    measures: Sequence[str] = MEASURES,
    min_precision: float = 0.75,
    max_rules: int = 12,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that reject texts labelled 0 rather than 1 in ``labels`` (``doc_id``, ``label``).

    Covering stops when the best rule's smoothed precision is below ``min_precision``. For
    readability, the list has at most ``max_rules`` rules of ``max_conditions`` conditions each.
    Rows with a null measure or no valid label are excluded from training, and the list is empty if
    there are no bad examples. Ties between thresholds go to the first measure and the lowest value.
    """
    for_pruning = F.pmod(F.xxhash64("doc_id"), F.lit(_PRUNING_FOLDS)) == 0
    examples = stored(
        stats_df.select("doc_id", *measures)
        .dropna()
        .join(clean_binary_labels(labels), "doc_id")
        .select(*measures, "label", for_pruning.alias("for_pruning"))
    )
    decision_list = DecisionList()
    while len(decision_list.rules) < max_rules:
        uncovered = examples.filter(decision_list.first_match().isNull())
        candidates = list(_grow_rule(uncovered, measures, max_conditions))
        if not candidates:
            break
        rule, coverage = max(candidates, key=_pruning_score)
        if (coverage.bad + coverage.pruning_bad + 1) / (
            sum(coverage) + 2
        ) < min_precision:
            break
        decision_list = DecisionList((*decision_list.rules, rule))
    return decision_list


def _rule_to_predicate(rule: Rule) -> Column:
    return reduce(operator.and_, (condition.holds() for condition in rule), F.lit(True))


def _grow_rule(
    examples: DataFrame, measures: Sequence[str], max_conditions: int
) -> Iterator[tuple[Rule, _RuleCoverage]]:
    """Yield rules, greedily adding the highest-gain condition until no good example is covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        splits = _iter_candidate_splits(
            _collect_histogram(examples.filter(_rule_to_predicate(rule)), measures),
            measures,
        )
        gain, condition, coverage = max(
            splits, key=lambda split: split[0], default=(0, None, None)
        )
        if gain <= 0:
            return
        rule += (condition,)
        yield rule, coverage
        if not coverage.good:
            return


def _pruning_score(candidate: tuple[Rule, _RuleCoverage]) -> tuple[int, int, int]:
    """Score a rule by its net correct rejections on the pruning set.

    Ties are broken on the growing set, then in favour of the shorter rule.
    """
    rule, coverage = candidate
    net_correct = coverage.pruning_bad - coverage.pruning_good
    return (
        net_correct,
        0 if coverage.pruning_bad else coverage.bad - coverage.good,
        -len(rule),
    )


def _collect_histogram(examples: DataFrame, measures: Sequence[str]) -> list[Row]:
    """Collect the four ``_RuleCoverage`` counts per measure and value, in sorted order."""
    values = F.posexplode(F.array(*(F.col(name).cast("double") for name in measures)))
    counts = [
        F.count_if((F.col("for_pruning") == for_pruning) & (F.col("label") == label))
        for for_pruning in (False, True)
        for label in (0, 1)
    ]
    exploded_df = examples.select(
        "label", "for_pruning", values.alias("measure", "value")
    )
    return sorted(exploded_df.groupBy("measure", "value").agg(*counts).collect())


def _iter_candidate_splits(
    histogram: list[Row], measures: Sequence[str]
) -> Iterator[tuple[float, Condition, _RuleCoverage]]:
    """Yield gain, condition and coverage for both sides of each split between adjacent values."""
    for measure_idx, group in groupby(histogram, operator.itemgetter(0)):
        rows = list(group)
        total = _RuleCoverage(*map(sum, zip(*(row[2:] for row in rows))))
        below = _RuleCoverage()
        for row, next_row in zip(rows, rows[1:]):
            below = _RuleCoverage(*map(operator.add, below, row[2:]))
            above = _RuleCoverage(*map(operator.sub, total, below))
            threshold = round((row.value + next_row.value) / 2, 6)
            for is_above, coverage in ((False, below), (True, above)):
                yield _foil_gain(coverage, total), Condition(
                    measures[measure_idx], is_above, threshold
                ), coverage


def _foil_gain(after: _RuleCoverage, before: _RuleCoverage) -> float:
    """Compute the FOIL information gain on the growing set."""
    if not after.bad:
        return 0.0
    precisions = [
        coverage.bad / (coverage.bad + coverage.good) for coverage in (after, before)
    ]
    return after.bad * math.log2(precisions[0] / precisions[1])
