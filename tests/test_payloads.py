"""Tests for selecting binary payloads by id, below and above the broadcast limit."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support.builders import (
    add_rows,
    csv_bytes,
    mail_bytes,
    corrupt_parquet_pages,
    stored,
)
from tests.support.compare import assert_rows_equal, to_sorted_tuples
from tests.support.plans import explain, recorded_jobs, recorded_writes
from tests.support.shop import LONG_ROWS
from tillfeed import parallel, schemas
from tillfeed.cli import JOBS
from tillfeed.sinks import tables
from tillfeed.sinks.lake import Lake
from tillfeed.sources import payloads
from tillfeed.sources.inputs import InputReader
from tillfeed.sources.payloads import IdFilter, join_payloads

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch, set_conf):
    """Treat every scan as large, so that none is repartitioned across the cores."""
    monkeypatch.setattr(parallel, "_SMALL_SPLITS_PER_CORE", -1)
    set_conf({"spark.sql.debug.maxToStringFields": 200})


@pytest.mark.parametrize(
    ("limit", "is_exact"), [(999, True), (100, True), (30, False), (1, False)]
)
def test_id_filter_keeps_all_ids_and_confirm_drops_false_positives(
    spark, monkeypatch, limit, is_exact
):
    monkeypatch.setattr(payloads, "ROWS_PER_BROADCAST", limit)
    ids = {*BOUNDARY_IDS, *random.Random(0).sample(range(-2000, 2000), 200)}
    ids_df = spark.createDataFrame(
        [(n, n % 3 or None) for n in ids], "id long, note int"
    )
    objects = spark.range(-3000, 3000).union(ids_df.select("id")).distinct()
    id_filter = IdFilter.of(
        ids_df.union(ids_df).union(ids_df.selectExpr("NULL", "1")), "id"
    )
    candidates = id_filter.sift(objects, "id")
    assert id_filter.is_exact == is_exact and len(id_filter.words) <= limit
    assert candidates.count() < (len(ids) + 400 if limit > 1 else 7000)
    assert_rows_equal(id_filter.confirm(candidates), ids_df)
    assert_rows_equal(join_payloads(ids_df, objects, "id"), ids_df)


def test_empty_id_set_returns_no_rows(spark):
    assert join_payloads(spark.range(0), spark.range(5), "id").collect() == []


def test_job_count_does_not_grow_with_ids_and_bitmap_avoids_shuffle(spark, monkeypatch):
    monkeypatch.setattr(payloads, "ROWS_PER_BROADCAST", 100)
    objects = spark.range(100_000).withColumn("content", F.col("id").cast("string"))

    def profile_join(ids: range) -> tuple[int, bool]:
        with recorded_jobs(spark) as jobs:
            joined = join_payloads(
                spark.range(ids.start, ids.stop, ids.step), objects, "id"
            )
            plan = explain(joined)
            assert joined.toArrow().num_rows == len(ids)
        return len(jobs), "Exchange hashpartitioning" in plan

    assert (
        profile_join(range(50)) == profile_join(range(800)) == profile_join(range(6000))
    )
    assert profile_join(range(0, 50_000, 250)) == profile_join(range(0, 50_000, 2))
    assert not profile_join(range(6000))[1]


def test_scan_skips_files_between_requested_ids(spark, tmp_path):
    table = schemas.STORED_OBJECTS
    add_rows(
        tmp_path, table, [stored(n, "mail/old", b"old") for n in range(1000, 2000)]
    )
    corrupt_parquet_pages(tmp_path / table.folder)
    for object_id in (5, 5000):
        add_rows(tmp_path, table, [stored(object_id, "mail/new", b"new")])
    ids_df = spark.createDataFrame([(5,), (5000,)], "object_id long")
    joined = join_payloads(
        ids_df, InputReader(spark, tmp_path).read(table), "object_id"
    )
    assert to_sorted_tuples(joined, "content") == [(b"new",)] * 2


def write_payloads(shop, indices: range) -> None:
    """Write every payload type under sparse ids. Every other feed is malformed CSV."""
    objects, runs = [], []
    for n in indices:
        feed = csv_bytes(LONG_ROWS) + b'"' * (n // 2 % 2)
        # The message is synthetic test data.
        message = mail_bytes("feed@alpha.example", attachments=[(f"pos{n}.csv", feed)])
        objects += [
            stored(1000 * n, f"pos-files/alpha/{n}.csv", feed),
            stored(1000 * n + 1, f"pos_transformed/alpha/t/{n}.csv", b"sales\n1\n"),
            stored(1000 * n + 2, f"mail/{n}", message),
        ]
        runs.append((1000 * n, "Weekly", "Run Complete", None, f"{n}.csv", feed))
    add_rows(shop, schemas.STORED_OBJECTS, objects)
    add_rows(shop, schemas.REPORT_RUNS, runs)


@pytest.mark.parametrize(
    ("name", "n_scans", "n_shuffling"),
    [
        ("transform_long_feed", 3, 1),
        ("expand_report_archives", 1, 1),
        ("route_mail", 1, 1),
    ],
)
def test_above_broadcast_limit_steps_scan_once_and_only_quarantine_stores_payloads(
    spark, shop, tmp_path, monkeypatch, name, n_scans, n_shuffling
):
    write_payloads(shop, range(0, 120, 2))
    JOBS[name](spark, shop, tmp_path / "out")
    write_payloads(shop, range(1, 120, 2))
    # A filter this small is saturated, so nearly every file from the first run is a false positive.
    monkeypatch.setattr(payloads, "ROWS_PER_BROADCAST", 1)
    original_write = DataFrameWriter.parquet
    plans = []
    payload_paths = []

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        payload_paths.extend([path] * ("content" in writer._df.columns))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with recorded_writes(spark, plans, "formatted"):
        result = JOBS[name](spark, shop, tmp_path / "out")
    assert result.count() == result.distinct().count() == 120
    assert len(re.findall(r"ReadSchema: .*content:binary", "".join(plans))) == n_scans
    shuffle_plans = [
        plan for plan in plans if re.search(r"\) Exchange\nInput .*\bcontent#", plan)
    ]
    assert len(shuffle_plans) == n_shuffling
    assert all(tables.QUARANTINE.folder in path for path in payload_paths)
    assert Lake(spark, tmp_path / "out").read(tables.QUARANTINE).count() == 60 * len(
        payload_paths
    )
