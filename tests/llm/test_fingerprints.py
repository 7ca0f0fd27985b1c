from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, generate_text
from tillfeed.llm import fingerprints as prints


def shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def collect_sketch_estimates(spark, pairs: list[tuple], k: int) -> list:
    texts_df = spark.createDataFrame(pairs, "first string, second string").coalesce(1)
    sketches_df = texts_df.select(
        *(prints.sketch(F.col(name), k).alias(name) for name in texts_df.columns)
    )
    first, second = F.col("first"), F.col("second")
    return sketches_df.select(
        prints.estimate_jaccard(first, second, k),
        prints.estimate_containment(first, second, k),
        prints.estimate_distinct_shingles(first, k),
    ).collect()


@pytest.mark.parametrize(("words", "k", "error"), [(60, 128, 1e-12), (6000, 512, 0.08)])
def test_estimates_are_exact_for_small_sets_and_approximate_for_large_sets(
    spark, words, k, error
):
    base_words = generate_text(1, 2 * words).split()
    starts = (0, words // 5, words // 2, words)
    pairs = [
        (
            " ".join(base_words[: words // 2]),
            " ".join(base_words[start : start + words]),
        )
        for start in starts
    ]
    for pair, (jaccard, containment, n_distinct) in zip(
        pairs, collect_sketch_estimates(spark, pairs, k)
    ):
        first, second = map(shingles, pair)
        assert jaccard == pytest.approx(
            len(first & second) / len(first | second), abs=error
        )
        assert containment == pytest.approx(len(first & second) / len(first), abs=error)
        assert n_distinct == pytest.approx(len(first), rel=2 * error)


def test_empty_texts_short_texts_and_undefined_containment(spark):
    pairs = [(None, " "), ("", "one two"), ("one two", ""), ("One\ttwo", "one two")]
    estimates = collect_sketch_estimates(
        spark, [*pairs, ("one two", generate_text(1, 5000))], k=4
    )
    assert list(map(tuple, estimates)) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, None, 1),
    ]


def test_merged_overlapping_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(2, 1000).split()
    chunk_rows = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 996, 100)
    ]
    rows_with_nulls = [(None, "a b"), (3, None)]
    expected_df = prints.with_fingerprints(
        documents(spark, [(1, " ".join(words)), *rows_with_nulls])
    )
    sketches_df = prints.with_fingerprints(
        documents(spark, chunk_rows + rows_with_nulls)
    )
    merged_df = prints.merge_sketches_by_key(sketches_df, ["doc_id"])
    assert dict(merged_df.collect()) == dict(
        expected_df.select("doc_id", "sketch").collect()
    )


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, corpus_dir, capsys):
    prints.with_fingerprints(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert "xxhash64" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )


def test_edge_case_rows(on_odd_rows):
    def add_fingerprints(docs):
        return prints.with_fingerprints(docs).withColumn(
            "hex", prints.sketch_to_hex(F.col("sketch"))
        )

    rows = on_odd_rows(add_fingerprints, ["sketch", "hex"])
    assert [len(rows[doc_id].hex) for doc_id in (1, 2, 3, 9, 8)] == [
        0,
        0,
        0,
        16,
        16 * prints.SKETCH_SIZE,
    ]
    assert rows[4].sketch == rows[2**63 - 2].sketch
