from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import documents, make_edge_case_documents, generate_text
from tillfeed.llm import components, near_dedup, queries
from tillfeed.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    with_duplicate_classes,
)
from tillfeed.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    compute_weighted_shingles,
)


def weights(text: str, shingle_size: int = 5) -> dict[tuple, float]:
    words = text.lower().split()
    counts = Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(left: dict, right: dict) -> float:
    x, y = (
        np.array([side.get(key, 0) for key in left | right]) for side in (left, right)
    )
    weight_pairs = Counter(
        (left[key], right[key]) for key in left.keys() & right.keys()
    )
    return sum(
        count / np.maximum(x / a, y / b).sum() for (a, b), count in weight_pairs.items()
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    doc_weights = {doc_id: weights(text) for doc_id, text in rows}
    hashes = {
        doc_id: set(map(hash, shingles)) for doc_id, shingles in doc_weights.items()
    }
    edges = (
        (a, b)
        for a, b in combinations(doc_weights, 2)
        if 5 * len(hashes[a] & hashes[b]) > min(len(hashes[a]), len(hashes[b]))
        and reference_probability_jaccard(doc_weights[a], doc_weights[b]) >= 0.8 - 1e-9
    )
    return reference_connected_components(doc_weights, edges)


def test_signature_collision_rate_matches_probability_jaccard():
    texts = [
        generate_text(seed, n_words, ["a", "b", "c"])
        for seed, n_words in enumerate((300, 200, 30, 1))
    ]
    shingles = compute_weighted_shingles(pa.array(texts), 1)
    signatures = compute_signatures(shingles, 4096)
    for a, b in combinations(range(len(texts)), 2):
        expected = reference_probability_jaccard(
            weights(texts[a], 1), weights(texts[b], 1)
        )
        assert probability_jaccard(shingles.of(a), shingles.of(b)) == pytest.approx(
            expected
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )
    single_doc_signatures = compute_signatures(
        compute_weighted_shingles(pa.array(texts[2:3]), 1), 4096
    )
    assert (single_doc_signatures[0] == signatures[2]).all()


@pytest.mark.parametrize(
    "settings",
    [NearDedupSettings(), NearDedupSettings(bands=8, band_rows=1, block_bytes=12_000)],
    ids=["default", "crowded buckets in small tiles"],
)
def test_clusters_match_brute_force(spark, settings):
    rng = random.Random(3)
    texts = [
        f"{generate_text(0, 90)} {generate_text(seed, 40)}".split()
        for seed in range(1, 25)
    ]
    for i in range(160):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(words)
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    expected = brute_force_clusters(rows)
    sizes = Counter(expected.values())
    result = with_duplicate_classes(documents(spark, rows), settings).collect()
    assert {row.doc_id: row.class_id for row in result} == expected
    assert (
        all(row.class_size == sizes[row.class_id] for row in result)
        and 24 < len(sizes) < 120
    )


def test_documents_sharing_only_a_template_are_pruned_before_tiling(spark, monkeypatch):
    pages = [
        (n, f"{generate_text(0, 90)} {generate_text(n, 30)}") for n in range(1, 201)
    ]
    duplicates = [
        (1000 + n, f"{text} {generate_text(1000 + n, 12)}") for n, text in pages[:10]
    ]
    original_tiles = near_dedup._tiles
    node_counts = []

    def spy_tiles(*args):
        node_counts.append(original_tiles(*args).select("node").distinct().count())
        return original_tiles(*args)

    monkeypatch.setattr(near_dedup, "_tiles", spy_tiles)
    settings = NearDedupSettings(bands=4, band_rows=1, block_bytes=12_000)
    result = with_duplicate_classes(
        documents(spark, pages + duplicates), settings
    ).collect()
    assert all(row.class_id == row.doc_id % 1000 for row in result)
    assert 0 < node_counts[0] <= 2 * len(duplicates)


def test_shared_paragraphs_do_not_cause_all_pairs_comparison(spark, monkeypatch):
    original_tiles = near_dedup._tiles
    pair_counts = []

    def spy_tiles(grouped, buckets, block_bytes):
        sizes = grouped.join(buckets, "bucket").groupBy("bucket").count().collect()
        pair_counts.append(sum(size * (size - 1) // 2 for _, size in sizes))
        return original_tiles(grouped, buckets, block_bytes)

    def make_page(seed: int) -> str:
        paragraph_ids = random.Random(seed).sample(range(1, 1000), 4)
        return " ".join(
            [
                generate_text(0, 150),
                *(generate_text(paragraph_id, 25) for paragraph_id in paragraph_ids),
            ]
        )

    monkeypatch.setattr(near_dedup, "_tiles", spy_tiles)
    rows = [(n, make_page(n)) for n in range(2000)]
    rows += [(2000 + n, f"{make_page(n)} and a footer") for n in range(0, 2000, 20)]
    settings = NearDedupSettings(block_bytes=200_000)
    result = with_duplicate_classes(documents(spark, rows), settings).collect()
    assert all(row.class_id == row.doc_id % 2000 for row in result)
    assert sum(pair_counts) < 0.1 * len(rows) ** 2 / 2


def test_connected_components_of_long_chains_and_large_stars(spark, monkeypatch):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 50)
    rng = random.Random(1)
    nodes = rng.sample(range(10**6), 900)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((max(nodes[400:]), n) for n in nodes[400:]),
    ]
    rng.shuffle(edges)
    roots = components.find_component_roots(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    assert len(roots) == len(expected) and dict(roots) == expected


def test_query_matches_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    expected = brute_force_clusters(list(zip(table["doc_id"], table["text"])))
    result = queries.duplicate_classes(spark, corpus_dir).collect()
    assert {row.doc_id: row.class_id for row in result} == expected
    assert {row.doc_id for row in result if row.kept} == set(expected.values())


def test_edge_case_rows(spark, on_odd_rows):
    rows = on_odd_rows(with_duplicate_classes, ["class_id", "class_size"])
    clusters = {doc_id: (row.class_id, row.class_size) for doc_id, row in rows.items()}
    assert clusters[1] == clusters[2] == clusters[3] == (1, 4) and clusters[
        2**63 - 2
    ] == (4, 3)
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [1, 4, 5, 5, None, -(2**63), 7, 8, 9]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )
