from __future__ import annotations

import math
import random
from itertools import product

from tests.llm.texts import EDGE_CASE_TEXTS, documents, labels, generate_text, run_sql
from tillfeed.llm import queries
from tillfeed.llm.corpus import read_documents
from tillfeed.llm.labels import held_out, read_labels
from tillfeed.llm.quality_rules import (
    Condition,
    DecisionList,
    _grow_rule,
    apply_rules,
    learn_rules,
)
from tillfeed.llm.queries_sql import TEXT_COUNTS_SQL
from tillfeed.llm.text_statistics import MEASURES, with_statistics

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_counts_match_reference_sql_on_edge_case_texts(spark):
    texts = ["a a a", "a a a a", "a b c x a b c", "ab c d a bc d"]
    texts += ["a b\na b\n \n \na b\r\n#*$%&|<>"]
    texts += [generate_text(seed, 60, ["a", "é"]) for seed in range(20)] + [
        text for _, text in EDGE_CASE_TEXTS
    ]
    docs = documents(spark, list(enumerate(texts)))
    counts_df = apply_rules(with_statistics(docs), DecisionList()).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert sorted(map(tuple, counts_df.collect())) == run_sql(TEXT_COUNTS_SQL, docs)


def test_sequential_covering_recovers_true_rules_from_noisy_labels(spark):
    rng = random.Random(5)
    rows = [(n, *(rng.randint(0, 9) for _ in range(3))) for n in range(6000)]
    is_bad = {n: x > 7 or (y > 5 and z <= 2) for n, x, y, z in rows}
    noisy_labels = [(n, int(bad == (rng.random() < 0.03))) for n, bad in is_bad.items()]
    stats_df = spark.createDataFrame(rows, "doc_id long, x int, y int, z int").coalesce(
        2
    )
    model = learn_rules(
        stats_df, labels(spark, noisy_labels), ["x", "y", "z"], max_conditions=3
    )
    assert [set(map(str, rule)) for rule in model.rules] == [
        {"x > 7.5"},
        {"y > 5.5", "z <= 2.5"},
    ]
    assert (
        dict(stats_df.select("doc_id", model.first_match().isNotNull()).collect())
        == is_bad
    )


def test_grown_conditions_match_exhaustive_threshold_search(spark):
    rng, features = random.Random(2), ["x", "y", "z"]
    points = [[rng.randrange(6) for _ in features] for _ in range(900)]
    rows = [
        (*p, int(sum(p) + rng.gauss(0, 3) < 10), n % 3 == 0)
        for n, p in enumerate(points)
    ]
    examples_df = spark.createDataFrame(
        rows, [*features, "label", "for_pruning"]
    ).coalesce(2)

    def filter_rows(condition: Condition) -> list[tuple]:
        index = features.index(condition.measure)
        return [
            row for row in rows if (row[index] > condition.threshold) == condition.above
        ]

    def foil_gain(condition: Condition) -> float:
        after, before = (
            [r[3] for r in subset if not r[4]]
            for subset in (filter_rows(condition), rows)
        )
        n_bad = after.count(0)
        return n_bad and n_bad * math.log2(
            n_bad / len(after) * len(before) / before.count(0)
        )

    conditions = [
        Condition(*c)
        for c in product(features, (False, True), (0.5, 1.5, 2.5, 3.5, 4.5))
    ]
    grown_rules = list(_grow_rule(examples_df, features, 3))
    assert len(grown_rules) == 3
    for rule, coverage in grown_rules:
        assert rule[-1] == max(conditions, key=foil_gain)
        rows = filter_rows(rule[-1])
        split_label_pairs = [(row[4], row[3]) for row in rows]
        assert coverage == tuple(
            map(split_label_pairs.count, product((False, True), (0, 1)))
        )


def test_learns_threshold_between_large_word_counts(spark):
    rows = [(n, "word " * (1200 if n % 2 else 3600)) for n in range(60)]
    labels_df = labels(spark, [(n, n % 2) for n, _ in rows])
    model = learn_rules(with_statistics(documents(spark, rows)), labels_df)
    assert model.rules == ((Condition("word_count", True, 2400.0),),)


def test_reports_first_matching_rule(spark):
    rules = DecisionList(((Condition("id", True, 1.5),), (Condition("id", True, 0.5),)))
    matched_rules = [
        row[0] for row in spark.range(3).select(rules.first_match()).collect()
    ]
    assert matched_rules == [None, "id > 0.5", "id > 1.5"]


def test_query_matches_sql_counts_and_held_out_labels(spark, corpus_dir):
    verdicts_df = queries.rule_verdicts(spark, corpus_dir)
    expected = run_sql(TEXT_COUNTS_SQL, read_documents(spark, corpus_dir))
    assert (
        sorted(map(tuple, verdicts_df.select("doc_id", *COUNT_COLUMNS).collect()))
        == expected
    )
    held_out_df = read_labels(spark, corpus_dir, "quality").filter(
        held_out(queries.LABEL_FOLDS)
    )
    rows = verdicts_df.filter("NOT base_failed").join(held_out_df, "doc_id").collect()
    assert any(not row.label for row in rows) and all(
        row.kept == row.label for row in rows
    )


def test_filter_plan_has_no_python_udf_or_shuffle(spark, corpus_dir, capsys):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    apply_rules(with_statistics(docs), DecisionList()).explain()
    plan = capsys.readouterr().out
    assert "regexp" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )


def test_edge_case_rows(spark, on_odd_rows):
    label_rows = [(4, 1), (4, 1), (5, 0), (5, 1), (8, None), (None, 0), (1, 0), (77, 0)]
    labels_df = labels(spark, label_rows)

    def learn_and_apply_rules(docs):
        stats_df = with_statistics(docs)
        return apply_rules(stats_df, learn_rules(stats_df, labels_df))

    rows = on_odd_rows(
        learn_and_apply_rules, [*COUNT_COLUMNS, *MEASURES, "failed_rule", "kept"]
    )
    assert all(
        rows[n].n_words == 0 and rows[n].base_failed and not rows[n].kept
        for n in (1, 2, 3)
    )
    assert rows[4].kept and rows[8].kept
