from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, generate_text
from tillfeed.llm import queries
from tillfeed.llm.corpus import read_documents, stored
from tillfeed.llm.domains import train_domain_model, with_domain_posteriors
from tillfeed.llm.mixing import (
    cap_source_shares,
    fit_mixture,
    repeat_rows,
    with_sampling_rates,
)
from tillfeed.llm.words import hash_words

DOMAINS = ["web", "books", "code"]


@pytest.fixture(scope="module")
def memberships(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([1.2, 0.3, 0.2], 4000).tolist()
    rows = list(zip(range(4000), rng.integers(0, 500, 4000).tolist(), posteriors))
    schema = "doc_id long, n_tokens long, posteriors array<double>"
    return stored(spark.createDataFrame(rows, schema).coalesce(2))


def weighted_tokens_by_domain(rows, weight_col: str) -> np.ndarray:
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_expected_tokens_meet_targets_with_rates_at_bounds(memberships):
    weights = {"web": 4, "books": 3, "code": 3}
    mixture = fit_mixture(memberships, DOMAINS, weights, volume=0.6, max_rate=2)
    rates_df = with_sampling_rates(memberships, mixture)
    rows = rates_df.collect()
    targets = 0.6 * sum(row.n_tokens for row in rows) * np.array([0.4, 0.3, 0.3])
    assert weighted_tokens_by_domain(rows, "rate") == pytest.approx(targets, rel=0.005)
    assert weighted_tokens_by_domain(rows, "rate") == pytest.approx(
        mixture.expected_tokens
    )
    assert weighted_tokens_by_domain(rows, "copies") == pytest.approx(targets, rel=0.04)
    assert (min(row.rate for row in rows), max(row.rate for row in rows)) == (0, 2)
    copies = {row.doc_id: row.copies for row in rows if row.copies}
    assert dict(repeat_rows(rates_df).groupBy("doc_id").count().collect()) == copies


def test_infeasible_targets_converge_to_least_squares_optimum(memberships):
    mixture = fit_mixture(memberships, DOMAINS, {"code": 1}, max_rate=2, tolerance=0.01)
    rows = memberships.collect()
    posteriors = np.array([row.posteriors for row in rows])
    tokens = posteriors * np.array([[row.n_tokens] for row in rows])
    rates = np.zeros(len(rows))
    for _ in range(5000):
        residuals = (rates @ tokens - mixture.target_tokens) / tokens.sum(axis=0)
        rates = (rates - posteriors @ residuals).clip(0, 2)
    assert mixture.expected_tokens == pytest.approx(rates @ tokens, rel=0.02)
    assert "code" in mixture.missed


def test_corpus_skewed_to_one_language_meets_targets(spark, tmp_path):
    langs = ["en"] * 188 + ["de", "es", "fr"] * 4
    rows = [
        (n, generate_text(n, 100, [lang, f"{lang}x"]), lang, "web")
        for n, lang in enumerate(langs)
    ]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source"])
    docs.write.parquet(f"{tmp_path}/all/documents.parquet")
    rates_df = queries.mixing_rates(spark, f"{tmp_path}/all").filter(
        "missed_targets = ''"
    )
    tokens = dict(
        rates_df.groupBy("domain")
        .agg(F.sum(F.col("rate") * F.col("n_tokens")))
        .collect()
    )
    assert tokens == pytest.approx(
        {"en": 8000, "de": 4000, "es": 4000, "fr": 4000}, rel=0.01
    )
    docs.filter("lang != 'fr'").write.parquet(f"{tmp_path}/some/documents.parquet")
    assert (
        queries.mixing_rates(spark, f"{tmp_path}/some").first().missed_targets == "fr"
    )


def test_dominant_source_is_downsampled_while_meeting_domain_targets(memberships):
    source_prefix = F.when(F.col("doc_id") % 3 == 0, "hot").when(
        F.col("doc_id") % 31 > 0, F.lit("s")
    )
    source_suffix = F.when(
        F.col("doc_id") % 3 > 0, (F.col("doc_id") % 31).cast("string")
    ).otherwise("")
    posteriors_df = memberships.withColumn(
        "source", F.concat(source_prefix, source_suffix)
    )
    shares = cap_source_shares(posteriors_df, 0.1)
    mixture = fit_mixture(
        posteriors_df, DOMAINS, {"web": 6, "books": 2, "code": 2}, shares
    )
    assert shares == {"hot": 0.1} and not mixture.missed
    rows = with_sampling_rates(posteriors_df, mixture).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    hot_rows = [row for row in rows if row.source == "hot"]
    assert weighted_tokens_by_domain(rows, "rate") / total_tokens == pytest.approx(
        [0.6, 0.2, 0.2], abs=0.001
    )
    assert weighted_tokens_by_domain(
        hot_rows, "rate"
    ).sum() / total_tokens == pytest.approx(0.1, abs=0.001)
    assert cap_source_shares(posteriors_df.filter("source IN ('hot', 's1')"), 0.1) == {}


def test_posteriors_match_reference_naive_bayes(spark):
    syllables = {"web": ["ka", "lo", "mi"], "books": ["ka", "lo", "or"]}
    rows = [
        (generate_text(n, 20 * len(domain), syllables[domain]), domain)
        for domain in syllables
        for n in range(3)
    ]
    model = train_domain_model(
        spark.createDataFrame(rows, ["text", "source"]), "source", DOMAINS
    )

    def hash_to_buckets(text: str) -> list[int]:
        return (hash_words(pa.array([text]))[0] % 2**14).tolist()

    def score_domain(text: str, domain: str) -> float:
        counts = Counter(
            hash_to_buckets(
                " ".join(train_text for train_text, label in rows if label == domain)
            )
        )
        smoothed_total = counts.total() + 0.1 * 2**14
        log_likelihood = sum(
            math.log((counts[bucket] + 0.1) / smoothed_total)
            for bucket in hash_to_buckets(text)
        )
        return smoothed_total * math.exp(
            log_likelihood / math.sqrt(len(hash_to_buckets(text)) or 1)
        )

    texts = [
        generate_text(n, n % 12, ["ka", "lo", "ka", "lo", "mi", "or"])
        for n in range(40)
    ]
    for row in with_domain_posteriors(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        expected_scores = np.array(
            [score_domain(row.text, domain) for domain in model.domains]
        )
        assert row.posteriors == pytest.approx(expected_scores / expected_scores.sum())


def test_high_rates_upsample_only_non_empty_rows(spark):
    rows = [(1, 10_000, [1.0, 0.0]), *[(None, 1, [0.0, 1.0])] * 2, (3, 0, [0.0, 1.0])]
    posteriors_df = spark.createDataFrame(
        rows, "doc_id long, n_tokens long, posteriors array<double>"
    )
    mixture = fit_mixture(posteriors_df, ["web", "code"], {"code": 1}, volume=0.5)
    resampled_df = repeat_rows(with_sampling_rates(posteriors_df, mixture))
    assert dict(resampled_df.groupBy("doc_id").count().collect()) == {
        None: pytest.approx(5001, abs=1)
    }


def test_mixed_text_splits_posterior_between_domains(spark):
    syllables = {"web": ["ka", "lo", "mi"], "books": ["thu", "wen", "or"]}
    rows = [
        (generate_text(n, 80, syllables[domain]), domain)
        for domain in syllables
        for n in range(20)
    ]
    rows += [("ka", None), (None, "code")]
    train_df = spark.createDataFrame(rows, "text string, source string")
    model = train_domain_model(train_df, "source", DOMAINS)
    domain_texts = [generate_text(99, 5, syllables[domain]) for domain in model.domains]
    docs = documents(spark, list(enumerate([*domain_texts, " ".join(domain_texts)])))
    web_posteriors = [
        row.posteriors[0]
        for row in sorted(with_domain_posteriors(docs, model).collect())
    ]
    assert model.domains == ("web", "books") and web_posteriors == pytest.approx(
        [1, 0, 0.5], abs=0.01
    )


def test_query_token_shares_by_true_domain_match_target_weights(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    rates_df = queries.mixing_rates(spark, corpus_dir).join(docs, "doc_id")
    tokens = dict(
        rates_df.groupBy("lang").agg(F.sum(F.col("rate") * F.col("n_tokens"))).collect()
    )
    shares = {lang: count / sum(tokens.values()) for lang, count in tokens.items()}
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.01)


@pytest.mark.parametrize("domains", [["en", "de"], ["none of them"]])
def test_edge_case_rows(on_odd_rows, domains):
    def add_sampling_rates(docs):
        model = train_domain_model(docs, "lang", domains)
        posteriors_df = with_domain_posteriors(docs, model)
        return with_sampling_rates(
            posteriors_df,
            fit_mixture(posteriors_df, model.domains, dict.fromkeys(domains, 1)),
        )

    rows = on_odd_rows(add_sampling_rates, ["n_tokens", "posteriors", "rate", "copies"])
    assert {(row.rate, row.copies) for row in rows.values()} == {(1, 1)} and rows[
        1
    ].n_tokens == 0


def test_edge_case_rows_with_non_uniform_rates(on_odd_rows):
    def add_sampling_rates(docs):
        model = train_domain_model(docs, "lang", ["en"])
        posteriors_df = with_domain_posteriors(docs, model)
        mixture = fit_mixture(
            posteriors_df, model.domains, {"en": 1}, {"web": 0.5}, max_steps=2
        )
        assert "web" in mixture.missed
        return with_sampling_rates(posteriors_df, mixture)

    rows = on_odd_rows(add_sampling_rates, ["n_tokens", "posteriors", "rate", "copies"])
    assert rows[8].rate == rows[4].rate < rows[1].rate == 1 < rows[7].rate
