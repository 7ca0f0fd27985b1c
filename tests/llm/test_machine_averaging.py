from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.texts import documents, labels, generate_text
from tillfeed.llm.machine_averaging import (
    BIAS_TERM,
    SHARD_MODELS_DDL,
    average_shard_models,
)
from tillfeed.llm.toxicity import score_toxicity, train_toxicity_model


def test_averaged_model_matches_truncated_svd_of_dense_interactions(spark):
    rng = np.random.default_rng(0)
    shards = (0, 2, 3)
    n_terms = 12
    rank = 2
    term_mask = rng.random((len(shards), n_terms)) < 0.7
    weights = rng.normal(size=term_mask.shape) * term_mask
    factors = rng.normal(size=(*term_mask.shape, rank)) * term_mask[..., None]
    rows = [(shard, BIAS_TERM, float(shard), [0.0] * rank) for shard in shards] + [
        (
            shards[shard_index],
            int(term),
            float(weights[shard_index, term]),
            factors[shard_index, term].tolist(),
        )
        for shard_index, term in zip(*np.nonzero(term_mask))
    ]
    averaged_model = average_shard_models(
        spark.createDataFrame(rows, SHARD_MODELS_DDL), n_terms, rank, prior=-1.0
    )

    u, s, vt = np.linalg.svd(
        np.mean([shard_factors @ shard_factors.T for shard_factors in factors], axis=0)
    )
    expected_interactions = u[:, :rank] * s[:rank] @ vt[:rank]
    actual_factors = averaged_model.factors.astype(float)
    assert actual_factors.T @ actual_factors == pytest.approx(
        expected_interactions, abs=0.01
    )
    assert averaged_model.weights == pytest.approx(weights.mean(axis=0), abs=1e-6)
    assert averaged_model.bias == pytest.approx(np.mean(shards) - 1)


def test_averaging_preserves_pairwise_interactions_regardless_of_partitioning(spark):
    # Synthetic words: each of two slurs is toxic with one of two groups and harmless with the other.
    rng, rows, true_labels = random.Random(3), [], {}
    for doc_id in range(6400):
        slur, group = rng.randrange(2), rng.randrange(2)
        pair = f"{('blorg', 'snarf')[slur]} {('quibs', 'wugs')[group]}"
        rows.append((doc_id, f"{generate_text(doc_id, 12)} {pair}"))
        true_labels[doc_id] = int(slur == group)
    train_df = documents(spark, rows[:6000])
    test_df = documents(spark, rows[6000:])
    labels_df = labels(spark, list(true_labels.items()))

    def train_and_score(df, shard_terms: int) -> np.ndarray:
        model = train_toxicity_model(df, labels_df, shard_terms=shard_terms)
        return np.array(
            [row.score for row in sorted(score_toxicity(test_df, model).collect())]
        )

    sharded_scores = train_and_score(train_df, 30_000)
    assert (
        np.mean(
            (sharded_scores >= 0.5)
            == [true_labels[doc_id] for doc_id, _ in rows[6000:]]
        )
        > 0.97
    )
    assert train_and_score(train_df.repartition(5), 30_000) == pytest.approx(
        sharded_scores
    )
    assert train_and_score(train_df, 1 << 20) != pytest.approx(sharded_scores)
