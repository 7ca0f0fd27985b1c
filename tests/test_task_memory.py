"""Tests that a task's Python memory usage does not grow with file count or file size."""

from __future__ import annotations

import tracemalloc

import pytest
from pyspark.sql import functions as F

from tests.support.builders import csv_bytes
from tests.support.compare import to_sorted_tuples
from tests.support.plans import explain
from tillfeed.codecs.batches import flat_map_rows
from tillfeed.codecs.blocks import read_blocks
from tillfeed.sinks.landing import fetch_grids
from tillfeed.sources.grids import explode_grid_cells


def test_input_and_output_arrow_batches_are_size_bounded(spark, monkeypatch):
    content = F.rpad(F.col("id").cast("string"), 100_000, "x").cast("binary")
    files = (
        spark.newSession().range(400, numPartitions=1).withColumn("content", content)
    )
    map_in_arrow = type(files).mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 8 << 20:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(type(files), "mapInArrow", checked_map_in_arrow)
    copies = flat_map_rows(
        files, lambda raw: [(raw,)], ["content"], "copy binary", lambda r: len(*r)
    )
    assert copies.filter(F.col("copy") == content).count() == 400


def test_wide_file_is_parsed_with_bounded_memory():
    content = csv_bytes(
        [f"{row}-{column}" for column in range(30)] for row in range(25_000)
    )
    tracemalloc.start()
    try:
        n_rows = sum(
            len(block.rows) for block in read_blocks("csv", content, frozenset())
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_rows == 25_000
    assert peak < 20 << 20


def test_landed_files_are_read_and_parsed_by_one_worker(spark, tmp_path):
    (tmp_path / "stored").write_bytes(b"a,NA\nb,c\n")
    schema = "file_id long, file_name string, path string, size_bytes long"
    manifest = spark.createDataFrame([(1, "sales.csv", "stored", 9)], schema)
    (blocks,) = fetch_grids(manifest, str(tmp_path))
    assert explain(blocks).count("MapInArrow") == 1
    assert to_sorted_tuples(explode_grid_cells(blocks), "row_idx", "cell") == [
        (0, "a"),
        (1, "b"),
        (1, "c"),
    ]
