from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import make_edge_case_documents, generate_text, run_sql
from tillfeed.llm import collocations, count_transducers, queries, queries_sql
from tillfeed.llm.collocations import (
    CollocationSettings,
    top_collocations_per_language,
    mine_collocations,
)
from tillfeed.llm.corpus import read_documents

LOW_COUNT_SETTINGS = CollocationSettings(min_count=4)


def count_phrases(text: str | None, max_words: int) -> Counter:
    """Count all n-grams of up to ``max_words`` words. The empty tuple holds the total word count."""
    counts = Counter()
    for segment in re.split(
        r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
    ):
        words = tuple(re.findall(r"[^\x20\x09]+", segment))
        for start in range(len(words)):
            counts.update(
                {words[start : start + size] for size in range(max_words + 1)}
            )
    return counts


def brute_force_collocations(
    rows: list[tuple], config: CollocationSettings
) -> list[tuple]:
    counts_by_lang, results = {}, []
    for lang, text in rows:
        counts = counts_by_lang.setdefault("und" if lang is None else lang, Counter())
        counts.update(count_phrases(text, config.max_words))
    for lang, freq in counts_by_lang.items():
        candidates = {
            p: f" {' '.join(p)} "
            for p in freq
            if len(p) > 1 and freq[p] >= config.min_count
        }
        for phrase, padded in candidates.items():
            containing_phrases = [
                p for p, text in candidates.items() if p != phrase and padded in text
            ]
            if all(
                100 * freq[p] < config.nested_percent * freq[phrase]
                for p in containing_phrases
            ):
                split_counts = [
                    (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
                ]
                scores = [
                    1000 * freq[phrase] * freq[()] // (left * right)
                    for left, right in split_counts
                ]
                min_split = split_counts[scores.index(min(scores))]
                results.append(
                    (
                        lang,
                        padded[1:-1],
                        freq[phrase],
                        *min_split,
                        freq[()],
                        min(scores),
                    )
                )
    return sorted(results)


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    words = [
        "a",
        "A",
        "ab",
        "b",
        "É",
        "é",
        "a\x01",
        "\x00",
        "of the",
        "new\tyork  city",
        "😀",
    ]
    separators = [" "] * 12 + [".", ", ", "\n", "\x0b", " !? "]
    languages = ["en", "en", "", None, "und", "two words"]
    return [
        (
            rng.choice(languages),
            "".join(rng.choice(words) + rng.choice(separators) for _ in range(n)),
        )
        for n in range(70)
    ]


@pytest.mark.parametrize(
    "chosen",
    [
        LOW_COUNT_SETTINGS,
        replace(LOW_COUNT_SETTINGS, range_bytes=200, parts_at_once=20),
        CollocationSettings(
            max_words=3, min_count=1, nested_percent=60, range_bytes=1000
        ),
    ],
)
def test_collocations_match_brute_force(spark, chosen):
    docs = spark.createDataFrame(make_corpus(), "lang string, text string")
    expected = brute_force_collocations(make_corpus(), chosen)
    assert sorted(map(tuple, mine_collocations(docs, chosen).collect())) == expected
    assert len(expected) > 100


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abA\x01 \t.", max_size=30), min_size=1, max_size=5),
    st.lists(
        st.lists(st.sampled_from(["a", "b", "ab", "c", "a\x01"]), max_size=3),
        max_size=5,
    ),
    st.sampled_from([0, 1000]),
)
def test_counts_are_independent_of_sharding_ranges_and_batching(
    texts, boundary_phrases, max_arcs
):
    def encode_path(words) -> bytes:
        return " ".join(["G", *words, ""]).encode()

    boundaries = sorted(set(map(encode_path, boundary_phrases)))
    transducers_by_range = {}
    counts = Counter()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(count_transducers, "_SHARD_WORDS", 4)
        for text in texts:
            shard = (
                pa.array([b"G "]),
                pa.array([f"{text}\n"]),
                pa.array(boundaries, pa.binary()),
            )
            for batch in count_transducers.build_shard_transducers(*shard, 3):
                for row_index, range_id in enumerate(batch["range"].to_pylist()):
                    transducers_by_range.setdefault(range_id, []).append(
                        batch.slice(row_index, 1)
                    )
    for range_id, transducers in transducers_by_range.items():
        range_bounds = boundaries[max(range_id - 1, 0) : range_id + 1]
        for batch in count_transducers.merge_transducer_counts(
            transducers, range_bounds, 2, max_arcs
        ):
            counts.update(dict(zip(*batch.to_pydict().values())))
    expected = count_phrases(".".join(texts), 3)
    expected_frequent = {
        encode_path(words): count for words, count in expected.items() if count >= 2
    }
    assert {
        path: count for path, count in counts.items() if count >= 2
    } == expected_frequent


def test_lookup_returns_counts_for_known_paths_and_zero_otherwise():
    paths = pa.array([b"G a ", b"G a b c ", b"G b "])
    counts = np.array([7, 2**40, 3])
    lookup_keys = pa.array(
        [b"G ", b"G a ", b"G a ", b"G a b ", b"G a b c ", b"G c ", b"H a "]
    )
    assert list(count_transducers.looked_up(lookup_keys, paths, counts)) == [
        0,
        7,
        7,
        0,
        2**40,
        0,
        0,
    ]


def test_skewed_bigram_prefix_is_split_across_ranges(spark):
    rows = [(b"G ", f"of the {generate_text(n, 3)}\n".encode()) for n in range(3000)]
    texts_df = spark.createDataFrame(rows, "group binary, text binary")
    boundaries = collocations._sample_range_boundaries(
        texts_df, replace(LOW_COUNT_SETTINGS, range_bytes=2000)
    )
    assert sum(path.startswith(b"G of the ") for path in boundaries) >= 3


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    phrase_count = 10**15 + 1
    n_words = 10**17 + 3
    small = 2 * 10**15 + 7
    large = 3 * 10**16 + 1
    part_counts = {0: n_words, 2: small, -2: large, 1: large, -1: small}
    df = spark.createDataFrame(
        [(phrase_count, part_counts)], "a long, parts map<int, long>"
    )
    min_split = df.select(
        collocations.find_min_score_split(F.col("a"), F.col("parts"))
    ).first()[0]
    assert tuple(min_split) == (
        1000 * phrase_count * n_words // (small * large),
        1,
        large,
        small,
    )


def test_ranking_breaks_ties_by_count_then_byte_order(spark):
    rows = [
        ("en", "é a", 5, 9),
        ("en", "z a", 5, 9),
        ("en", "y y", 6, 9),
        ("en", "a a", 9, 8),
    ]
    phrases_df = spark.createDataFrame(
        [*rows, ("de", "b b", 1, 1)], ["lang", "phrase", "a", "score"]
    )
    ranked = sorted(
        top_collocations_per_language(phrases_df, 3)
        .select("lang", "rank", "phrase")
        .collect()
    )
    assert [row.phrase for row in ranked] == ["b b", "y y", "z a", "é a"]


def test_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(["group", "a", "path"], F.lit("extra"))
    )
    config = CollocationSettings(min_count=20)
    expected = brute_force_collocations(docs.select("lang", "text").collect(), config)
    assert (
        sorted(map(tuple, mine_collocations(docs, config).collect())) == expected != []
    )
    assert mine_collocations(docs.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.get_top_collocations(spark, corpus_dir)
    expected = run_sql(
        queries_sql.TOP_COLLOCATIONS_SQL, read_documents(spark, corpus_dir)
    )
    assert sorted(map(tuple, result_df.collect())) == expected != []
    assert [name for name, dtype in result_df.dtypes if dtype != "bigint"] == [
        "lang",
        "phrase",
    ]
