"""Five-stage pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes the Spark session, the previous stage's output, and the directory of tables used
to train models. All but the last return the ``documents`` columns and drop any others.
Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.folders import Folder
from tillfeed.llm.bpe import load_vocabulary, round_trip
from tillfeed.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD,
    read_documents,
    stored,
    text_or_empty,
)
from tillfeed.llm.domains import with_domain_posteriors
from tillfeed.llm.line_dedup import remove_duplicate_lines
from tillfeed.llm.mixing import repeat_rows, with_sampling_rates
from tillfeed.llm.near_dedup import drop_near_duplicates
from tillfeed.llm.queries import (
    TOXICITY_THRESHOLD,
    build_corpus_mixture,
    build_domain_model,
    build_toxicity_model,
)
from tillfeed.llm.remnants import drop_residual_duplicates
from tillfeed.llm.toxicity import score_toxicity
from tillfeed.scratch import new_scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above the toxicity threshold. Duplicate rows are treated alike."""
    scored_df = score_toxicity(docs, build_toxicity_model(spark, sf_dir))
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and drop documents that have no words left as a result.

    ``n_chars`` is recomputed for modified documents. Duplicate rows are treated alike.
    """
    deduped_df = remove_duplicate_lines(docs)
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(WORD))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, including duplicate rows and blank texts.

    Texts are compared both before and after line deduplication. The lowest ID is kept.
    """
    original_df = read_documents(spark, sf_dir)
    return drop_near_duplicates(
        drop_residual_duplicates(docs.select(*DOCUMENT_COLUMNS), original_df)
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target weights while preserving the total token count.

    Weights are per language, and a dominant source is downsampled. Sampling rates are rounded
    using a hash of the ID, so duplicate rows get the same number of copies.
    """
    model = build_domain_model(spark, sf_dir)
    posteriors_df = with_domain_posteriors(docs, model)
    mixture = build_corpus_mixture(
        stored(posteriors_df.select("source", "n_tokens", "posteriors")), model
    )
    return repeat_rows(with_sampling_rates(posteriors_df, mixture)).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE ``ids`` and whether they decode to its text. Duplicate rows are kept."""
    return round_trip(docs, load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == text_or_empty()).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_domains),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to shared storage as Parquet.

    Each intermediate result is deleted once the next is written, so only the last one remains.
    """
    docs = read_documents(spark, sf_dir)
    previous_path = None
    for _, stage in STAGES[:-1]:
        output_path = new_scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        if previous_path:
            Folder(spark, previous_path).remove()
        docs = spark.read.parquet(output_path)
        previous_path = output_path
    return STAGES[-1][1](spark, docs, sf_dir)
