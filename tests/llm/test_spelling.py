"""Tests for spelling variant detection. All words and misspellings are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import documents, edit_distance, make_edge_case_documents
from tillfeed.llm import spelling
from tillfeed.llm.automata import Automaton, build_prefix_tree, minimise_prefix_tree
from tillfeed.llm.one_edit import find_one_edit_pairs
from tillfeed.llm.spelling import (
    SpellingSettings,
    group_variants,
    find_spelling_variants,
)

VOCABULARIES = st.sets(st.text("abé", max_size=5), min_size=1, max_size=30).map(sorted)


def build_minimal_automaton(words: list[str]) -> Automaton:
    labels = np.array([ord(char) for word in words for char in f"^{word}"])
    return minimise_prefix_tree(
        build_prefix_tree(labels, np.array([len(word) + 1 for word in words]))[0]
    )


def brute_force_corrections(counts: Counter, config: SpellingSettings) -> list[tuple]:
    words = [
        w
        for w, n in counts.items()
        if len(w) >= config.min_chars and n >= config.min_count
    ]
    neighbours = {
        word: [other for other in words if edit_distance(word, other) == 1]
        for word in words
    }
    corrections = {}
    for word in words:
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = (
            best if counts[best] >= config.form_ratio * counts[word] else None
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    rows = (
        (
            w,
            corrections[w],
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(corrections[w]),
        )
        for w in words
    )
    return sorted(rows)


@settings(max_examples=200, deadline=None)
@given(VOCABULARIES)
def test_minimal_automaton_has_one_state_per_suffix_set(words):
    prefixes = {word[:size] for word in words for size in range(len(word) + 1)}
    suffix_sets = {
        frozenset(w[len(p) :] for w in words if w.startswith(p)) for p in prefixes
    }
    assert len(build_minimal_automaton(words).weights) == len(suffix_sets) + 1


@settings(max_examples=200, deadline=None)
@given(VOCABULARIES)
def test_finds_each_one_edit_pair_exactly_once(words):
    pairs = [
        (words[a], words[b])
        for a, b in zip(*find_one_edit_pairs(build_minimal_automaton(words)))
    ]
    assert sorted(pairs) == [
        (a, b) for a in words for b in words if edit_distance(a, b) == 1
    ]


@pytest.mark.parametrize(
    "chosen",
    [SpellingSettings(), SpellingSettings(1, 1, form_ratio=2, partition_letters=12)],
)
def test_variant_groups_match_brute_force(spark, chosen):
    rng = random.Random(3)
    words = (
        "".join(rng.choices("aaab😀", k=rng.choice([1, 2, 6, 7, 8])))
        for _ in range(400)
    )
    counts = Counter({word: rng.choice([1, 2, 2, 5, 20, 20, 200]) for word in words})
    occurrences_df = spark.createDataFrame(
        [(None,), *zip(counts.elements())], "word string"
    )
    expected = brute_force_corrections(counts, chosen)
    assert (
        sorted(map(tuple, group_variants(occurrences_df, chosen).collect())) == expected
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_long_correction_chain_resolves_to_root(spark):
    chain = ["b" * n + "a" * (8 - n) for n in range(8)]
    docs = documents(
        spark, [(n, f"{word.upper()}-" * 2**n) for n, word in enumerate(chain, 1)]
    )
    rows = sorted(
        find_spelling_variants(docs, SpellingSettings(form_ratio=2)).collect()
    )
    assert [row.form for row in rows] == [*chain[1:], None]
    assert {row.root for row in rows} == {chain[-1]}


def test_common_prefix_is_split_to_avoid_skew(spark):
    word_col = F.concat(F.lit("commonstem"), F.format_string("%03d", "id")).alias(
        "word"
    )
    vocabulary_df = spark.range(1000).select(word_col, F.col("id").alias("n"))
    entries_df, _ = spelling._explode_initial_states(vocabulary_df, 500)
    assert (
        max(row["count"] for row in entries_df.groupBy("state").count().collect())
        <= 100
    )
    assert spelling.find_word_neighbours(vocabulary_df, 500).count() == 1000 * 27


def test_long_words_are_compared_without_truncation(spark):
    long_word = "y" * 3000
    docs = documents(
        spark,
        [
            (1, f"{long_word} " * 20),
            (2, f"{long_word}y {long_word}y {long_word}zz {long_word}zz"),
        ],
    )
    rows = sorted(find_spelling_variants(docs).collect())
    assert [(row.n_near, row.form) for row in rows] == [
        (1, None),
        (1, long_word),
        (0, None),
    ]


def test_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(["n", "form", "root"], F.lit("extra"))
    )
    corpus_text = (
        " ".join(row.text or "" for row in docs.collect()).encode().lower().decode()
    )
    counts = Counter(re.findall("[a-zÀ-ÿ]+", corpus_text))
    expected = brute_force_corrections(counts, SpellingSettings())
    assert sorted(map(tuple, find_spelling_variants(docs).collect())) == expected != []
    assert find_spelling_variants(docs.limit(0)).collect() == []
