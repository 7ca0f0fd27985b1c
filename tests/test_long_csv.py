"""Tests that CSV files split across tasks parse the same as with a sequential reader."""

from __future__ import annotations

import random
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.builders import csv_bytes
from tests.support.compare import assert_rows_equal, records, to_sorted_tuples
from tests.support.shop import LONG_ROWS, land
from tillfeed.codecs.blocks import HEAD_ROWS, RowBlock, read_blocks
from tillfeed.codecs.csv_ranges import cut, read_first_block, read_split_blocks
from tillfeed.jobs import files
from tillfeed.parallel import run_concurrently
from tillfeed.scratch import materialize, materialize_all
from tillfeed.sinks.landing import fetch_grids
from tillfeed.sources import long_csv
from tillfeed.sources.grids import NULL_MARKERS, iter_grid_passes

UTF8_BOM = b"\xef\xbb\xbf"
CSV_FRAGMENTS = [
    b"a",
    b"NA",
    b",",
    b",",
    b'"',
    b'""',
    b"\n",
    b"\n",
    b"\r\n",
    b"\r",
    "é".encode(),
    UTF8_BOM,
]
MULTILINE_SALES_CSV = csv_bytes(
    [["Title"], [*LONG_ROWS[0], "Note"]]
    + [[*LONG_ROWS[1], f'line {n}\n1/7/2026,8,"Elm",1,2,3\r\n'] for n in range(3000)]
)


def reading(blocks: list[RowBlock]) -> tuple:
    """Normalize a file's blocks for comparison, keeping only what downstream steps use."""
    rows = sorted((n, tuple(cells)) for block in blocks for n, cells in block.rows)
    heads = {
        tuple((n, tuple(cells)) for n, cells in head if n < HEAD_ROWS)
        for head in (
            block.rows if block.head is None else block.head for block in blocks
        )
    }
    errors = [
        block.error.partition(" in position")[0] for block in blocks if block.error
    ]
    return rows, heads, errors, sum(block.head is None for block in blocks)


@settings(max_examples=500, deadline=None)
@given(
    st.sampled_from([b"", UTF8_BOM, UTF8_BOM + b'"\n"']),
    st.sampled_from([0, HEAD_ROWS - 2, HEAD_ROWS, HEAD_ROWS + 1]),
    st.lists(st.sampled_from([*CSV_FRAGMENTS * 5, b"\xff"]), max_size=40),
    st.integers(1, 30),
)
def test_split_read_matches_sequential_read(prefix, n_rows, fragments, range_bytes):
    content = prefix + b"x,y\n" * n_rows + b"".join(fragments)
    blocks = [
        b
        for split in cut(content, range_bytes)
        for b in read_split_blocks(split, NULL_MARKERS)
    ]
    expected = list(read_blocks("csv", content, NULL_MARKERS))
    assert reading(blocks) == reading(expected)
    assert reading([read_first_block(content, range_bytes, NULL_MARKERS)]) == reading(
        expected[:1]
    )


@pytest.mark.parametrize("place", ["table", "folder"])
def test_large_files_are_split_across_tasks_without_changing_cells(
    spark, tmp_path, monkeypatch, place
):
    monkeypatch.setattr(long_csv, "RANGE_BYTES", 64)
    rng = random.Random(0)
    contents = [
        MULTILINE_SALES_CSV[:20_000].rpartition(b'"\r\n')[0] + b'"',
        b"",
        b"short\n",
        b"\n" * 999,
    ]
    contents += [
        b"x" * 999,
        b'a\n"' + b"\n" * 999 + b'",b\n' + b"c\n" * 99,
        b"a\n" * 999 + b"\xff",
    ]
    contents += [b"".join(rng.choices(CSV_FRAGMENTS, k=1500)) for _ in range(30)]
    rows = [(n, f"{n}.CSV", content) for n, content in enumerate(contents)]
    files_df = spark.createDataFrame(
        rows, "file_id long, file_name string, content binary"
    )
    for _, name, content in rows:
        (tmp_path / name).write_bytes(content)
    manifest = files_df.selectExpr(
        "* EXCEPT (content)", "file_name path", "len(content) size_bytes"
    )
    passes = (
        iter_grid_passes(files_df)
        if place == "table"
        else fetch_grids(manifest, str(tmp_path))
    )
    actual = materialize_all(
        p.withColumn("task", F.spark_partition_id()) for p in passes
    ).collect()
    for file_id, content in enumerate(contents):
        blocks = [
            RowBlock(r.rows, r.head, False, r.error)
            for r in actual
            if r.file_id == file_id
        ]
        assert reading(blocks) == reading(
            list(read_blocks("csv", content, NULL_MARKERS))
        ), file_id
    assert len({row.task for row in actual if row.file_id == 0 and row.rows}) > 4


def test_small_files_are_read_in_one_pass(spark):
    rows = [(1, "a.csv", b"a"), (2, "b.csv", None)]
    passes = iter_grid_passes(
        spark.createDataFrame(rows, ["file_id", "file_name", "content"])
    )
    assert [materialize(blocks).count() for blocks in passes] == [2]


def test_headers_and_lines_are_unchanged_when_every_file_is_split(
    spark, awkward_dir, monkeypatch
):
    jobs = (files.detect_header_rows, files.map_feed_columns, files.unpivot_wide_weeks)
    steps = [partial(job, spark, awkward_dir) for job in jobs]
    expected = run_concurrently(spark, *steps)
    monkeypatch.setattr(long_csv, "RANGE_BYTES", 50)
    monkeypatch.setattr(long_csv, "_RANGES_PER_TASK", 10_000)
    for actual_df, expected_df in zip(run_concurrently(spark, *steps), expected):
        assert_rows_equal(actual_df, expected_df)


def test_no_header_is_detected_for_file_with_late_parse_error(spark, shop):
    land(
        shop,
        1,
        {
            "alpha/long.csv": MULTILINE_SALES_CSV,
            "alpha/cut.csv": MULTILINE_SALES_CSV[:-4],
        },
    )
    assert to_sorted_tuples(
        files.detect_header_rows(spark, shop), "object_id", "header_idx"
    ) == [(1, 1)]
