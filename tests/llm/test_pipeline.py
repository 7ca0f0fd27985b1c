from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.texts import DOCUMENT_DDL, make_edge_case_documents, generate_text
from tillfeed.llm import queries
from tillfeed.llm.corpus import DOCUMENT_COLUMNS, stored
from tillfeed.scratch import get_shared_folder


def run_all_stages(spark, docs, data_dir) -> dict[str, list]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir))
        assert name == "bpe" or docs.schema.names == list(DOCUMENT_COLUMNS)
        results[name] = docs.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    # Synthetic test data: a toxic text, an exact duplicate, a shared footer and a near duplicate.
    footer = "all rights are reserved by nobody"
    texts = {
        101: f"{generate_text(101, 60)} you stupid worthless idiot, pathetic loser",
        102: f"{generate_text(102, 200)}\n{footer}",
        103: f"{generate_text(102, 200)}\n{footer}",
        104: f"{generate_text(104, 60)}\n{footer}!",
        105: f"{generate_text(102, 200)} and three more",
    }
    extra_rows = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
    ]
    docs = make_edge_case_documents(spark).unionByName(
        spark.createDataFrame(extra_rows, DOCUMENT_DDL), True
    )
    results = run_all_stages(spark, docs, corpus_dir)
    ids = {name: {row.doc_id for row in rows} for name, rows in results.items()}

    assert {row.doc_id for row in docs.collect()} - ids["toxicity"] == {101}
    assert ids["toxicity"] - ids["line_dedup"] == {103, 2**63 - 2}
    assert ids["line_dedup"] - ids["near_dedup"] == {2, 3, 105}
    shortened = next(row for row in results["near_dedup"] if row.doc_id == 104)
    assert (shortened.text, shortened.n_chars) == (
        generate_text(104, 60),
        len(generate_text(104, 60)),
    )
    assert set(results["mixing"]) <= set(results["near_dedup"])
    assert len(results["bpe"]) == len(results["mixing"]) > 0
    assert all(row.round_trip for row in results["bpe"])


def test_near_duplicates_are_dropped_even_after_line_dedup(spark, tmp_path):
    lines = [generate_text(n, 40) for n in range(10)]
    texts = {
        n: "\n".join([*lines[:n], f"{lines[n]} edited", *lines[n + 1 :]])
        for n in (1, 2, 3)
    }
    texts[4] = f"{lines[0]}\n{generate_text(40, 300)}"
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    docs = spark.createDataFrame(rows, DOCUMENT_DDL)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    # Simulate an earlier stage dropping the first of the three near duplicates.
    docs = docs.filter("doc_id > 1")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stored(stage(spark, docs, str(tmp_path)))
    assert sorted(row.doc_id for row in docs.collect()) == [2, 4]


def test_empty_input_produces_empty_output(spark, corpus_dir):
    assert not any(
        run_all_stages(
            spark, make_edge_case_documents(spark).limit(0), corpus_dir
        ).values()
    )


def test_run_deletes_intermediate_tables_and_preserves_input(
    spark, tmp_path, monkeypatch
):
    def list_scratch_tables() -> set[Path]:
        return set(Path(get_shared_folder(spark)).rglob("_SUCCESS"))

    def renumber(spark, docs, data_dir):
        return docs.selectExpr("doc_id + 1 AS doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("renumber", renumber)] * 4)
    spark.range(3).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    tables_before = list_scratch_tables()
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == [
        (4,),
        (5,),
        (6,),
    ]
    assert len(list_scratch_tables() - tables_before) == 1
    assert spark.read.parquet(f"{tmp_path}/documents.parquet").count() == 3


def test_full_run_token_shares_approximate_domain_weights(spark, corpus_dir):
    token_counts = dict(
        corpus_pipeline.run(spark, corpus_dir).groupBy("lang").sum("n_tokens").collect()
    )
    shares = {
        lang: count / sum(token_counts.values()) for lang, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.08)
