"""Tests for output tables, scratch data and landed files."""

from __future__ import annotations

import os
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.builders import make_df
from tests.support.compare import assert_rows_equal, to_sorted_tuples
from tests.support.plans import explain
from tillfeed.folders import Folder
from tillfeed.parallel import run_concurrently
from tillfeed.schemas import DIM_STATE, STAGED_ROWS
from tillfeed.scratch import materialize, scratch_scope, get_shared_folder
from tillfeed.sinks.lake import Batch, Lake
from tillfeed.sinks.landing import land_files
from tillfeed.sources import payloads
from tillfeed.sources.inputs import InputReader


def test_batch_append_is_idempotent(spark, tmp_path):
    lake = Lake(spark, tmp_path / "sales, 5% off")
    assert lake.read(DIM_STATE).collect() == []
    for batch_id, name in [("007", "first"), ("007", "replayed"), (8, "second")]:
        with lake.batch(batch_id) as batch:
            batch.append(DIM_STATE, make_df(spark, DIM_STATE, [(1, name)]))
    assert to_sorted_tuples(lake.read(DIM_STATE)) == [
        (1, "first", "007"),
        (1, "second", "8"),
    ]
    assert lake.batch_ids(DIM_STATE.folder) == ["007", "8"]
    assert to_sorted_tuples(InputReader(spark, lake.root).read(DIM_STATE)) == [
        (1, "first"),
        (1, "second"),
    ]


def test_failed_batch_is_not_visible_and_resumes_with_same_id(
    spark, tmp_path, crash_before
):
    lake = Lake(spark, tmp_path)
    df = make_df(spark, DIM_STATE, [(1, "x")])
    with crash_before(DIM_STATE), lake.next_batch("flow") as failed_batch:
        failed_batch.append(DIM_STATE, df)
    assert lake.read(DIM_STATE).isEmpty()
    with lake.next_batch("flow") as resumed_batch:
        resumed_batch.append(DIM_STATE, df)
    with lake.next_batch("flow") as next_batch:
        assert failed_batch.id == resumed_batch.id < next_batch.id


def test_interrupted_move_is_not_visible_and_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, tmp_path)
    original_move_to = Folder.move_to
    df = make_df(spark, DIM_STATE, [(n, "first") for n in range(6)]).repartition(3)

    def move_one_file_then_fail(staging: Folder, target: Folder) -> None:
        name = staging.names()[-1]
        original_move_to(staging.child(name), target.child(name))
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(Folder, "move_to", move_one_file_then_fail)
        Batch(lake, "b").append(DIM_STATE, df)
    assert (
        list(tmp_path.glob("dim_state.parquet/*/*.parquet"))
        and lake.read(DIM_STATE).isEmpty()
    )
    Batch(lake, "b").append(DIM_STATE, make_df(spark, DIM_STATE, [(1, "replayed")]))
    assert_rows_equal(df, lake.read(DIM_STATE))


def test_join_payloads_matches_inner_join_when_ids_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(payloads, "ROWS_PER_BROADCAST", 4)
    objects_df = spark.range(-20, 20).withColumn("content", F.col("id").cast("string"))
    ids_df = spark.range(-30, 12, 5)
    assert_rows_equal(
        payloads.join_payloads(ids_df, objects_df, "id"), objects_df.join(ids_df, "id")
    )


def test_batch_id_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="batch id"), Lake(spark, tmp_path).batch(
        "../x"
    ):
        pass


def test_scratch_scope_removes_only_data_created_in_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(2)))
        assert (
            scoped_df.count() == 2
            and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        )
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_landing_failure_does_not_block_other_files(spark, tmp_path):
    root = tmp_path / "landing zone"
    root.mkdir()
    (root / "blocked").write_text("a file where the vendor's folder should be")
    rows = [
        ("blocked", "a.csv", b"1"),
        ("free", "a.csv", b"2"),
        ("skipped", "a.csv", None),
    ]
    files_df = spark.createDataFrame(
        rows, "vendor string, file_name string, content binary"
    )
    landed_df = land_files(files_df.coalesce(1), str(root), F.lit("m"))
    result_df = landed_df.selectExpr(
        "vendor", "isnotnull(path)", "isnotnull(landing_error)"
    )
    expected = [
        ("blocked", False, True),
        ("free", True, False),
        ("skipped", False, False),
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(result_df) == expected
    assert [path.read_bytes() for path in root.glob("*/*/*")] == [b"2"]


def test_concurrent_actions_do_not_share_thread_local_properties(spark):
    barrier = Barrier(2)

    def set_and_get(value: str) -> str:
        spark.sparkContext.setLocalProperty("owner", value)
        barrier.wait(timeout=30)
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(
        spark, lambda: set_and_get("a"), lambda: set_and_get("b")
    ) == ["a", "b"]
