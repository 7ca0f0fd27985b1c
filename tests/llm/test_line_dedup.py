from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents, edit_distance, generate_text
from tillfeed.llm import queries
from tillfeed.llm.line_dedup import (
    remove_duplicate_lines,
    variant_keys,
    is_within_edit_distance,
)

SHORT_TEXTS = st.text("abé", max_size=6)


def reference_line_dedup(rows: list[tuple], max_edits: int) -> dict[int, str]:
    seen_lines, result = set(), {}
    for doc_id, text in sorted(rows):
        kept_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip(" \t\r")
            is_duplicate = any(
                edit_distance(line, other) <= max_edits for other in seen_lines if other
            )
            if not line or not is_duplicate:
                kept_lines.append(raw_line)
            seen_lines.add(line)
        result[doc_id] = "\n".join(kept_lines)
    return result


@settings(deadline=None, max_examples=300)
@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(1, 2))
def test_lines_share_variant_key_iff_within_edit_distance(first, second, max_edits):
    def get_keys(line):
        code_points = np.array([ord(character) for character in line], np.uint32)
        return set(np.concatenate(list(variant_keys(code_points, max_edits))))

    expected = edit_distance(first, second) <= max_edits
    assert (
        bool(get_keys(first) & get_keys(second))
        == expected
        == is_within_edit_distance(first, second, max_edits)
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_line_dedup_matches_pairwise_reference(spark, max_edits):
    rng = random.Random(max_edits)
    lines = [generate_text(seed, 3) for seed in range(12)] + [
        "",
        " ",
        "ab",
        "ac",
        "q",
        "é",
        "xyz",
    ]
    for _ in range(137):
        line = rng.choice(lines)
        pos = rng.randint(0, len(line))
        lines.append(
            line[:pos]
            + rng.choice(["", "x", "😀", " "])
            + line[pos + rng.randint(0, 1) :]
        )
    rng.shuffle(lines)
    rows = [(7 * n % 40, "\n".join(lines[4 * n : 4 * n + 4])) for n in range(39)]
    result_df = remove_duplicate_lines(documents(spark, rows), max_edits)
    assert {
        row.doc_id: row.text for row in result_df.collect()
    } == reference_line_dedup(rows, max_edits)


def test_query_deduplicates_short_lines(spark, tmp_path):
    lines = [
        "All rights reserved.",
        "All rights reserved",
        "Home",
        "home",
        "-",
        "*",
        "ab",
        "Hmoe",
    ]
    documents(spark, list(enumerate(lines))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.deduplicated_lines(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in rows} == reference_line_dedup(
        list(enumerate(lines)), 1
    )
    assert sorted(row.doc_id for row in rows if row.n_removed) == [1, 3, 5]


def test_deduplicates_very_long_line_and_shared_footer(spark):
    long_line = generate_text(1, 20_000)
    rows = [
        (n, f"the same footer on each page\n{generate_text(n, 12)}")
        for n in range(2, 300)
    ]
    rows += [(0, long_line), (1, long_line[:50_000] + long_line[50_001:])]
    result_df = remove_duplicate_lines(documents(spark, rows))
    removed_counts = dict(result_df.select("doc_id", "n_removed").collect())
    assert [
        doc_id for doc_id, count in sorted(removed_counts.items()) if count != 1
    ] == [0, 2]


def test_edge_case_rows(on_odd_rows):
    rows = on_odd_rows(remove_duplicate_lines, ["n_lines", "n_removed"])
    assert [(rows[doc_id].text, rows[doc_id].n_lines) for doc_id in (1, 2)] == [
        (None, 0),
        ("", 0),
    ]
    assert [doc_id for doc_id, row in rows.items() if row.n_removed] == [2**63 - 2]
