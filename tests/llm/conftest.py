from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
)


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def on_odd_rows(spark):
    """Run a transform on edge-case and empty input, check common invariants, and return rows by ID.

    ``output_columns`` are the columns it adds. The input already contains them with stale values,
    which the transform must overwrite.
    """

    def check_transform(transform, output_columns):
        docs = make_edge_case_documents(spark).selectExpr(
            "*", *(f"'stale' AS {name}" for name in output_columns)
        )
        result_df = transform(docs)
        empty_df = transform(docs.limit(0))
        rows = result_df.collect()
        assert result_df.columns == docs.columns and len(rows) == len(EDGE_CASE_TEXTS)
        assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
        assert all(
            row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
        )
        assert all(row[name] != "stale" for row in rows for name in output_columns)
        first, duplicate = (row for row in rows if row.doc_id == 4)
        assert first == duplicate
        return {row.doc_id: row for row in rows}

    return check_transform
