"""Queries that run each operator with production settings, given a session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.llm.bpe import load_vocabulary, round_trip
from tillfeed.llm.class_lm import score_texts, train_class_model
from tillfeed.llm.collocations import top_collocations_per_language, mine_collocations
from tillfeed.llm.compression_quality import score_quality, train_compression_model
from tillfeed.llm.corpus import read_documents, stored, text_or_empty
from tillfeed.llm.domains import DomainModel, train_domain_model, with_domain_posteriors
from tillfeed.llm.labels import held_out, read_labels
from tillfeed.llm.license_signatures import SIGNATURES
from tillfeed.llm.licenses import distinct_labels, scan_licenses
from tillfeed.llm.line_dedup import remove_duplicate_lines
from tillfeed.llm.mixing import (
    Mixture,
    cap_source_shares,
    fit_mixture,
    with_sampling_rates,
)
from tillfeed.llm.near_dedup import with_duplicate_classes
from tillfeed.llm.passage_dedup import remove_repeated_passages
from tillfeed.llm.quality_rules import MIN_WORDS, apply_rules, learn_rules
from tillfeed.llm.text_statistics import with_statistics
from tillfeed.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

# Fold counts for the classifiers and the language model. One fold of each is held out.
LABEL_FOLDS = 5
TEXT_FOLDS = 10
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
# The domain label column, and each domain's target share of tokens in the mixed corpus.
DOMAIN_COLUMN = "lang"
DOMAIN_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
# A source whose token share exceeds this cap gets the cap as its target share.
MAX_SOURCE_SHARE = 0.1
PHRASES_PER_LANGUAGE = 2000
# Signatures whose matches are always reported, even when nested in a more specific match.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that are within one edit of an earlier line."""
    return remove_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being labelled good with the compression classifier."""
    docs = read_documents(spark, data_dir)
    model = train_compression_model(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    return _to_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and sampling rate under ``build_corpus_mixture``.

    ``missed_targets`` is a comma-separated list of domains and sources whose targets are not met.
    """
    model = build_domain_model(spark, data_dir)
    docs = with_domain_posteriors(read_documents(spark, data_dir), model)
    memberships = stored(docs.select("doc_id", "source", "n_tokens", "posteriors"))
    mixture = build_corpus_mixture(memberships, model)
    domain_names = F.lit(list(model.domains)).cast("array<string>")
    top_domain_idx = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    rates_df = with_sampling_rates(memberships, mixture).withColumn(
        "domain", F.get(domain_names, top_domain_idx)
    )
    return rates_df.withColumn("missed_targets", F.lit(",".join(mixture.missed)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being labelled toxic with the factorization machine."""
    scored_df = score_toxicity(
        read_documents(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    return _to_predictions(scored_df, TOXICITY_THRESHOLD)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50-byte substrings of earlier documents.

    ``kept_sha256`` is the digest of the remaining text.
    """
    docs = remove_repeated_passages(read_documents(spark, data_dir))
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = round_trip(read_documents(spark, data_dir), load_vocabulary(), packed=True)
    return docs.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, identified by its lowest id (the one kept)."""
    docs = with_duplicate_classes(read_documents(spark, data_dir))
    is_kept = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return docs.select("doc_id", "class_id", "class_size", is_kept.alias("kept"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class trigram model and a unigram model."""
    docs = read_documents(spark, data_dir)
    model = train_class_model(docs.filter(~held_out(TEXT_FOLDS)))
    return score_texts(docs, model).select(
        "doc_id",
        held_out(TEXT_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned rules."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    stats_df = stored(with_statistics(docs).drop("text"))
    eligible_df = stats_df.filter(F.col("n_words") >= MIN_WORDS)
    rules = learn_rules(eligible_df, _read_training_labels(spark, data_dir, "quality"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_rules(stats_df, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rule"
    )


def get_top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top-scoring collocations of two to five words, in rank order."""
    phrases = mine_collocations(read_documents(spark, data_dir))
    top_phrases = top_collocations_per_language(phrases, PHRASES_PER_LANGUAGE)
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``BASE_PHRASES`` match positions and all detected license labels."""
    base_signature_ids = [
        i for i, signature in enumerate(SIGNATURES) if signature.pattern in BASE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["signature"].isin(base_signature_ids)
    )
    docs = scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    return docs.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(distinct_labels(F.col("base.label")), ",").alias("base_labels"),
        F.array_join(distinct_labels(F.concat("base.label", "licenses")), ",").alias(
            "labels"
        ),
        "score",
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = _read_training_labels(spark, data_dir, "toxic")
    return train_toxicity_model(read_documents(spark, data_dir), labels)


def build_domain_model(spark: SparkSession, data_dir: str) -> DomainModel:
    return train_domain_model(
        read_documents(spark, data_dir), DOMAIN_COLUMN, list(DOMAIN_WEIGHTS)
    )


def build_corpus_mixture(memberships: DataFrame, model: DomainModel) -> Mixture:
    """Fit sampling rates that meet the domain weights while capping each source's share."""
    source_targets = cap_source_shares(memberships, MAX_SOURCE_SHARE)
    return fit_mixture(memberships, model.domains, DOMAIN_WEIGHTS, source_targets)


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_labels(spark, data_dir, column).filter(~held_out(LABEL_FOLDS))


def _to_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
