"""Helpers for comparing results as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_glob}')"
        )
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(rows: DataFrame | Iterable[Mapping]) -> list[dict]:
    return (
        rows.toArrow().to_pylist()
        if isinstance(rows, DataFrame)
        else [dict(r) for r in rows]
    )


def to_sorted_tuples(rows: DataFrame | Iterable[Mapping], *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as deterministically sorted tuples."""
    projected = (tuple(row[name] for name in columns or row) for row in records(rows))
    return sorted(projected, key=_row_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that the rows match on all of ``actual``'s columns, with a tolerance for floats."""
    actual = records(actual)
    expected = records(expected)
    columns = list(actual[0]) if actual else []
    actual_rows = to_sorted_tuples(actual, *columns)
    expected_rows = to_sorted_tuples(expected, *columns)
    for row, other in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, row, other)
        ), f"{columns}\n got {row}\nwant {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, want {len(expected_rows)}"


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value)
        for value in row
    )


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
