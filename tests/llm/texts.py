"""Small test corpora. All words, including the insults, are synthetic."""

from __future__ import annotations

import random
import zlib

import duckdb
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_DDL = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ne ru ta vo zé shi pa do ül".split()
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "rank",
    "tie",
    "digest",
    "node",
    "count",
    "word",
    "label",
    "place",
    "a.b`c",
)


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(2)


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, generate_text(4, 70)),
    (4, generate_text(4, 70)),
    (5, generate_text(5, 70)),
    (5, generate_text(55, 70)),
    (None, generate_text(6, 70)),
    (None, None),
    (-(2**63), "x"),
    (7, "naïve 😀 ÄÖÜ   中文 \x00 <|endoftext|>"),
    (8, generate_text(8, 40_000)),
    (9, "y" * 30_000),
    (2**63 - 2, generate_text(4, 70)),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from ``EDGE_CASE_TEXTS`` with nulls in every document column, plus conflicting columns."""
    rows = [
        (
            doc_id,
            text,
            *(("en", "web", len(text)) if text and doc_id != 7 else (None,) * 3),
        )
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    extra_columns = (
        f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMN_NAMES
    )
    return (
        spark.createDataFrame(rows, DOCUMENT_DDL)
        .coalesce(3)
        .selectExpr("*", *extra_columns)
    )


def run_sql(sql: str, docs: DataFrame) -> list[tuple]:
    """Run ``sql`` in DuckDB with ``docs`` registered as ``documents`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        return sorted(connection.sql(sql).fetchall())


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance in code points."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
