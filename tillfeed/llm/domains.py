"""A naive Bayes classifier that assigns each text posterior probabilities over a few domains."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.arrays import flatten_strings, matrix_to_list_array, iter_batch_slices
from tillfeed.llm.corpus import (
    apply_session_defaults,
    text_or_empty,
    with_struct_fields,
)
from tillfeed.llm.words import hash_words

# Hash buckets per domain in the count table, which is collected to the driver.
_NUM_HASH_BUCKETS = 1 << 14
_MAX_DOMAINS = 256
_MAX_MEAN_TOKEN_LENGTH = 32


@dataclass(frozen=True)
class DomainModel:
    domains: tuple[str, ...]
    log_priors: np.ndarray
    # One row per domain, one column per word hash bucket.
    log_likelihoods: np.ndarray


def train_domain_model(
    labelled_df: DataFrame, label_column: str, domains: Sequence[str]
) -> DomainModel:
    """Train the model on word counts from rows whose ``label_column`` is one of ``domains``.

    Rows with a null or unknown label are ignored. Domains with no labelled words are dropped, so
    the model may have no domains.
    """
    domains = list(domains)
    if len(domains) > _MAX_DOMAINS:
        raise ValueError(f"at most {_MAX_DOMAINS} domains are supported")
    n_cells = len(domains) * _NUM_HASH_BUCKETS

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                buckets, lengths = _hash_to_buckets(batch["text"][rows])
                domain_offsets = batch["domain"][rows].to_numpy() * _NUM_HASH_BUCKETS
                np.add.at(counts, np.repeat(domain_offsets, lengths) + buckets, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})

    domain_names = F.lit(domains).cast("array<string>")
    domain_index = (
        F.array_position(domain_names, F.col(label_column).cast("string")) - 1
    )
    examples_df = apply_session_defaults(labelled_df).select(
        domain_index.alias("domain"), text_or_empty().alias("text")
    )
    partial_counts_df = examples_df.filter("domain >= 0").mapInArrow(
        count_words, "cell long, count long"
    )
    totals = partial_counts_df.groupBy("cell").sum("count").toArrow()
    counts = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_cells).reshape(
        -1, _NUM_HASH_BUCKETS
    )

    observed_domains = np.flatnonzero(counts.any(axis=1))
    smoothed = counts[observed_domains] + 0.1
    word_totals = smoothed.sum(axis=1)
    return DomainModel(
        tuple(domains[index] for index in observed_domains),
        np.log(word_totals / word_totals.sum()),
        np.log(smoothed / word_totals[:, None]),
    )


def with_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``n_tokens`` (the word count) and ``posteriors`` (in the order of ``model.domains``).

    Words are not independent, so the log-likelihood is divided by the square root of the word
    count, which avoids overconfident posteriors for mixed and short texts. A null or blank text
    gets the priors. ``n_tokens`` is at least one per 32 bytes; otherwise repeating a text with
    very few spaces would appear to cost no tokens.
    """

    @F.arrow_udf("struct<n_tokens: long, posteriors: array<double>>")
    def predict_posteriors(texts: pa.Array) -> pa.Array:
        n_tokens = np.zeros(len(texts), np.int64)
        log_likelihoods = np.zeros((len(texts), len(model.domains)))
        for rows in iter_batch_slices(texts):
            buckets, lengths = _hash_to_buckets(texts[rows])
            text_indices = np.repeat(np.arange(len(lengths)), lengths)
            n_tokens[rows] = lengths
            for domain, log_probs in enumerate(model.log_likelihoods):
                log_likelihoods[rows, domain] = np.bincount(
                    text_indices, log_probs.take(buckets), len(lengths)
                )
        logits = (
            model.log_priors
            + log_likelihoods / np.sqrt(np.maximum(n_tokens, 1))[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        posteriors = matrix_to_list_array(
            exp_logits / exp_logits.sum(axis=1, keepdims=True)
        )
        n_tokens = np.maximum(
            n_tokens, np.diff(flatten_strings(texts)[1]) // _MAX_MEAN_TOKEN_LENGTH
        )
        return pa.StructArray.from_arrays(
            [n_tokens, posteriors], ["n_tokens", "posteriors"]
        )

    return with_struct_fields(
        apply_session_defaults(docs),
        predict_posteriors(text_or_empty()),
        "n_tokens",
        "posteriors",
    )


def _hash_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, lengths = hash_words(texts)
    return (hashes & np.uint64(_NUM_HASH_BUCKETS - 1)).view(np.int64), lengths
