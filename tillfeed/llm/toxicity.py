"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as an insult combined
with the mention of a group. A linear model would have to penalize each term on its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    iter_batch_slices,
    expand_run_indices,
)
from tillfeed.llm.corpus import apply_session_defaults, text_or_empty
from tillfeed.llm.factorization import (
    FactorizationMachine,
    PackedFactorizationMachine,
    SparseRows,
    quantize_term_counts,
)
from tillfeed.llm.labels import sample_per_class, limit_bytes_per_label
from tillfeed.llm.machine_averaging import average_shard_models, fit_shard_models
from tillfeed.llm.words import hash_words, outside_punctuation
from tillfeed.scratch import materialize_with_metrics, scratch_scope

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_HASH_BUCKETS = 1 << 20
_WINDOW_BATCH_SIZE = 128
# Training steps are divided among shards, but each needs this many to learn pairwise interactions.
_MIN_SHARD_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    # Term IDs are hash bucket indices.
    machine: FactorizationMachine


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = 10_000,
    training_bytes: int = 64 << 20,
    rank: int = 8,
    steps: int = 600,
    dropout: float = 0.25,
    shard_terms: int = 1 << 20,
) -> ToxicityModel:
    """Train on the full text of up to ``sample_per_label`` documents per label (1 = toxic, 0 = not).

    Terms are lowercased words without punctuation. Every term, however rare, uses the weight and
    factors of its hash bucket. The sample is also capped at ``training_bytes`` of text per label
    and stays on the executors: each task fits a shard of about ``shard_terms`` terms, and the shard
    models are averaged. Null and conflicting labels are ignored. With no usable labels, every text
    scores below 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sample, prior = sample_per_class(docs, labels, sample_per_label)
        examples = _featurize_sample(limit_bytes_per_label(sample, training_bytes))
        examples, metrics = materialize_with_metrics(
            examples, terms=F.sum(F.size("terms"))
        )
        n_shards = math.ceil((metrics["terms"] or 1) / shard_terms)
        shard_steps = min(steps, max(steps // n_shards, _MIN_SHARD_STEPS))
        shard_models = fit_shard_models(examples, n_shards, rank, shard_steps, dropout)
        return ToxicityModel(
            average_shard_models(shard_models, _NUM_HASH_BUCKETS, rank, prior)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, window_words: int = 512
) -> DataFrame:
    """Add ``score``, the probability that the text or any passage in it is toxic.

    Enough harmless words would dilute any insult, so texts longer than ``window_words`` are also
    scored in sliding windows of that size, which overlap by 50% and cover the whole text. The
    maximum score is used. Texts with no words, including null and empty ones, are scored from the
    model's bias alone.
    """
    stride = max(window_words // 2, 1)
    # Broadcast the model, whose size is bounded by the bucket count. Capturing it in the closure
    # would make each worker hold a pickled copy as well.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        PackedFactorizationMachine.of(model.machine)
    )

    def compute_max_scores(texts: pa.Array) -> np.ndarray:
        buckets, lengths = _hash_to_buckets(texts)
        scores = broadcast_model.value.probabilities(_count_terms(buckets, lengths))
        excess_words = lengths - window_words
        text_idx, window_idx = expand_run_indices(
            np.where(excess_words > 0, 1 - (-excess_words // stride), 0)
        )
        starts = lengths_to_offsets(lengths)[text_idx] + np.minimum(
            window_idx * stride, excess_words[text_idx]
        )
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = buckets[starts[batch_slice, None] + np.arange(window_words)]
            terms = _count_terms(windows.ravel(), np.full(len(windows), window_words))
            np.maximum.at(
                scores,
                text_idx[batch_slice],
                broadcast_model.value.probabilities(terms),
            )
        return scores

    @F.arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        chunks = [compute_max_scores(texts[rows]) for rows in iter_batch_slices(texts)]
        # Round because the low bits of vectorized results can vary with a row's batch position.
        return pa.array(np.concatenate(chunks).round(12))

    return apply_session_defaults(docs).withColumn(
        "score", toxicity_udf(text_or_empty())
    )


def _hash_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every word, in order, and the word count of each text."""
    hashes, lengths = hash_words(texts, outside_punctuation)
    return (hashes & np.uint64(_NUM_HASH_BUCKETS - 1)).view(np.int64), lengths


def _count_terms(buckets: np.ndarray, lengths: np.ndarray) -> SparseRows:
    """Return the distinct terms and quantized counts of each consecutive run of words."""
    row_offsets = np.repeat(np.arange(len(lengths)) * _NUM_HASH_BUCKETS, lengths)
    flat_indices, counts = np.unique(row_offsets + buckets, return_counts=True)
    terms_per_row = np.bincount(flat_indices // _NUM_HASH_BUCKETS, None, len(lengths))
    return SparseRows(
        terms_per_row,
        (flat_indices % _NUM_HASH_BUCKETS).astype(np.int32),
        quantize_term_counts(counts),
    )


def _featurize_sample(sample: DataFrame) -> DataFrame:
    """Replace each text with its distinct ``terms`` and their quantized counts (``levels``)."""

    @F.arrow_udf("struct<terms: array<int>, levels: array<byte>>")
    def term_counts_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            _count_terms(*_hash_to_buckets(texts[rows]))
            for rows in iter_batch_slices(texts)
        )
        lengths, terms, levels = map(np.concatenate, zip(*chunks))
        list_arrays = [
            to_list_array(values, lengths_to_offsets(lengths))
            for values in (terms, levels.view(np.int8))
        ]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "levels"])

    features_df = sample.select("draw", "label", term_counts_udf("text").alias("row"))
    return features_df.select("draw", "label", "row.*")
