"""Distributed factorization machine training: fit one model per shard, then average the models.

Biases and weights can be averaged directly. Factors cannot, since each fit determines them only up
to a rotation. However, concatenating the shard models' factors gives the sum of their interactions,
and projecting that matrix onto its principal axes restores the original rank with minimal error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.arrays import (
    to_binary_array,
    flatten_strings,
    matrix_to_list_array,
    expand_run_indices,
)
from tillfeed.llm.corpus import stored
from tillfeed.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tillfeed.llm.labels import log_odds

# Sentinel term whose weight is a shard model's bias minus the log odds of its training labels.
BIAS_TERM = -1
SHARD_MODELS_DDL = "shard int, term int, weight float, factors array<float>"


def fit_shard_models(
    examples: DataFrame, n_shards: int, rank: int, steps: int, dropout: float
) -> DataFrame:
    """Fit one model per shard and return its ``weight`` and ``factors`` by ``shard`` and ``term``.

    ``examples`` has a unique ``draw``, a ``label``, and the ``terms`` and ``levels`` of
    ``SparseRows``. Partitioning and row order depend only on ``draw``, so a retried task produces
    the same model.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (all_batches := list(batches)):
            return
        table = pa.Table.from_batches(all_batches).sort_by("draw")
        terms, levels = (table[name].combine_chunks() for name in ("terms", "levels"))
        labels = table["label"].to_numpy()
        term_ids = np.unique(terms.flatten())
        rows = SparseRows(
            terms.value_lengths().to_numpy(),
            term_ids.searchsorted(terms.flatten()).astype(np.int32),
            levels.flatten().to_numpy().view(np.uint8),
        )
        model = fit_factorization_machine(
            rows, labels, len(term_ids), rank, steps, dropout
        )
        bias = model.bias - log_odds(labels.sum(), len(labels) - labels.sum())
        columns = {
            "shard": pa.repeat(table["shard"][0], len(term_ids) + 1),
            "term": np.append(term_ids, np.int32(BIAS_TERM)),
            "weight": np.append(model.weights, np.float32(bias)),
            "factors": matrix_to_list_array(np.pad(model.factors.T, ((0, 1), (0, 0)))),
        }
        yield from pa.table(columns).to_batches(1 << 14)

    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("draw"), n_shards).cast("int")
    )
    return sharded.repartitionById(n_shards, "shard").mapInArrow(
        fit_partition, SHARD_MODELS_DDL
    )


def average_shard_models(
    shard_models: DataFrame, n_terms: int, rank: int, prior: float
) -> FactorizationMachine:
    """Average the models from ``fit_shard_models``, using ``prior`` as the log odds of label 1.

    A term missing from a shard model counts as zero. Only the average is collected to the driver,
    and it has at most ``n_terms`` rows regardless of the number of shards.
    """
    weights = np.zeros(n_terms, np.float32)
    factors = np.zeros((rank, n_terms), np.float32)
    shard_factors = F.collect_list(F.struct("shard", "factors")).alias("parts")
    aggregated = stored(
        shard_models.groupBy("term").agg(F.sum("weight").alias("weight"), shard_factors)
    )
    bias_row = aggregated.filter(F.col("term") == BIAS_TERM).first()
    if not bias_row:
        return FactorizationMachine(prior, weights, factors)
    shard_ids = np.sort([entry.shard for entry in bias_row.parts])
    terms = aggregated.filter(F.col("term") != BIAS_TERM)
    axes = _compute_principal_axes(terms, shard_ids, rank) / math.sqrt(len(shard_ids))

    @F.arrow_udf("binary")
    def project_factors(shard_factors: pa.Array) -> pa.Array:
        projected = (
            _concat_shard_factors(shard_factors, shard_ids, rank) @ axes
        ).astype(np.float32)
        return to_binary_array(
            projected.ravel(), np.arange(len(shard_factors) + 1) * rank
        )

    mean_weight = (F.col("weight") / len(shard_ids)).cast("float")
    averaged = terms.select("term", mean_weight, project_factors("parts")).toArrow()
    term_ids = averaged[0].to_numpy()
    factor_bytes = flatten_strings(averaged[2].combine_chunks())[0]
    weights[term_ids] = averaged[1].to_numpy()
    factors[:, term_ids] = factor_bytes.view(np.float32).reshape(len(term_ids), rank).T
    return FactorizationMachine(
        prior + bias_row.weight / len(shard_ids), weights, factors
    )


def _compute_principal_axes(
    terms: DataFrame, shard_ids: np.ndarray, rank: int
) -> np.ndarray:
    """Return the top ``rank`` eigenvectors of the Gram matrix of the concatenated shard factors."""
    width = len(shard_ids) * rank

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            _concat_shard_factors(batch["parts"], shard_ids, rank) for batch in batches
        )
        total = sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((width, width))
        )
        yield pa.record_batch({"cell": np.arange(width**2), "product": total.ravel()})

    partial_grams = terms.select("parts").mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    cells = partial_grams.groupBy("cell").sum("product").toArrow()
    gram = np.zeros((width, width))
    gram.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return np.linalg.eigh(gram).eigenvectors[:, width - rank :]


def _concat_shard_factors(
    shard_factors: pa.Array, shard_ids: np.ndarray, rank: int
) -> np.ndarray:
    """Return a matrix with one row per term, concatenating its factors in ``shard_ids`` order."""
    shard, factors = shard_factors.flatten().flatten()
    stacked = np.zeros((len(shard_factors), len(shard_ids), rank))
    indices = expand_run_indices(shard_factors.value_lengths().to_numpy())[
        0
    ], shard_ids.searchsorted(shard)
    stacked[indices] = factors.flatten().to_numpy().reshape(len(factors), rank)
    return stacked.reshape(len(shard_factors), len(shard_ids) * rank)
