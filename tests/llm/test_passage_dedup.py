from __future__ import annotations

import os.path
import random
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents, generate_text
from tillfeed.llm import passage_dedup, passage_routing, queries
from tillfeed.llm.arrays import flatten_strings
from tillfeed.llm.passage_dedup import remove_repeated_passages
from tillfeed.llm.passage_routing import PassageRouter
from tillfeed.llm.suffix_array import (
    compute_suffix_lengths,
    compute_lcp,
    build_suffix_array,
)

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes), min_size=1
)


def reference_passage_dedup(
    rows: list[tuple], width: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed spans and remaining bytes, using a set of all windows in earlier documents."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        duplicate_mask = np.zeros(len(data) + 2, bool)
        for i, window in enumerate(windows, 1):
            if window in seen:
                duplicate_mask[i : i + width] = True
        seen.update(windows)
        spans = np.flatnonzero(np.diff(duplicate_mask)).reshape(-1, 2).tolist()
        result[doc_id] = (
            spans,
            np.frombuffer(data, np.uint8)[~duplicate_mask[1:-1]].tobytes(),
        )
    return result


@settings(deadline=None, max_examples=200)
@given(BYTE_STRING_LISTS)
def test_suffix_array_and_lcp_match_brute_force(strings):
    data, offsets = flatten_strings(pa.array(strings + strings[:1], pa.binary()))
    suffix_lengths = compute_suffix_lengths(offsets)
    suffixes = [data[i : i + suffix_lengths[i]].tobytes() for i in range(len(data))]
    suffix_array = build_suffix_array(data, suffix_lengths)
    assert suffix_array.tolist() == sorted(range(len(data)), key=suffixes.__getitem__)
    expected_lcp = [
        len(os.path.commonprefix([suffixes[a], suffixes[b]]))
        for a, b in pairwise(suffix_array)
    ]
    assert (
        compute_lcp(data, offsets, suffix_lengths, suffix_array)[
            suffix_array[1:]
        ].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize("singly", [False, True])
def test_router_emits_each_window_once_and_colocates_equal_windows(monkeypatch, singly):
    monkeypatch.setattr(passage_routing, "_SECTION_BYTES", 700)
    monkeypatch.setattr(passage_routing, "_SCAN_WINDOWS", 90)
    texts = [
        generate_text(1, 200),
        "",
        "short",
        generate_text(2, 30) + generate_text(1, 100),
        "ab" * 200,
        "z" * 50,
    ]
    texts = [text.encode() for text in texts]
    router, routed = PassageRouter(50, singly), []
    for batch in router.pieces(pa.array(texts)):
        anchors = router.anchors(batch["piece"], batch["anchor_at"].to_numpy())
        for piece, anchor in zip(batch.to_pylist(), anchors):
            for i in range(len(piece["piece"]) - 49):
                window = piece["piece"][i : i + 50]
                routed.append(
                    (window, piece["row"], piece["start"] + i, piece["route"], anchor)
                )
    expected = [
        (t[i : i + 50], n, i) for n, t in enumerate(texts) for i in range(len(t) - 49)
    ]
    assert sorted(entry[:3] for entry in routed) == sorted(expected)
    for _, group in groupby(sorted(routed), lambda entry: entry[0]):
        assert len({entry[3:] for entry in group}) == 1


@given(st.integers(1, 10**9), st.integers(2, 10**4))
def test_shuffle_strides_respect_fan_out_limit(n_buckets, fan_out):
    strides = passage_dedup._compute_shuffle_strides(n_buckets, fan_out)
    assert strides[-1] == 1
    assert all(
        previous <= fan_out * stride
        for previous, stride in pairwise([n_buckets, *strides])
    )


@pytest.mark.parametrize(("width", "fan_out"), [(9, 1000), (50, 1000), (50, 4)])
def test_matches_reference_with_small_buckets_shards_and_hot_passages(
    spark, monkeypatch, width, fan_out
):
    monkeypatch.setattr(passage_dedup, "_MAX_TASKS", 7)
    rng = random.Random(width)
    passages = [generate_text(seed, rng.randint(2, 40)) for seed in range(30)] + [
        "ha " * 90,
        "\0" * 120,
    ]
    rows = []
    for doc_id in rng.sample(range(-500, 500), 400):
        parts = [
            rng.choice(passages)[rng.randint(0, 20) :],
            generate_text(doc_id + 1000, 8),
            passages[0],
        ]
        rows.append((doc_id, "".join(rng.sample(parts, rng.randint(1, 3)))))
    result = remove_repeated_passages(
        documents(spark, rows), width, 4000, 1500, fan_out
    )
    actual = {
        row.doc_id: (list(map(list, row.removed)), row.kept) for row in result.collect()
    }
    assert actual == reference_passage_dedup(rows, width)


def test_query_matches_reference(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    sizes = {
        doc_id: len(text.encode())
        for doc_id, text in zip(table["doc_id"], table["text"])
    }
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in reference_passage_dedup(
            list(zip(sizes, table["text"])), 50
        ).items()
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, corpus_dir).collect()))
        == expected
    )


def test_edge_case_rows(on_odd_rows):
    rows = on_odd_rows(remove_repeated_passages, ["removed", "kept"])
    duplicate = rows.pop(2**63 - 2)
    assert (duplicate.kept, len(duplicate.removed)) == (b"", 1)
    assert all(
        row.kept == (row.text or "").encode() and not row.removed
        for row in rows.values()
    )
