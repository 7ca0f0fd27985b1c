"""Tests for the jobs' query plans when no table is small enough to broadcast."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.builders import make_df
from tests.support.plans import explain, recorded_writes
from tillfeed import parallel
from tillfeed.cli import JOBS
from tillfeed.jobs import files, intake, lines
from tillfeed.operators.joins import join_aggregate
from tillfeed.operators.matching import match_products
from tillfeed.operators.resolve import resolve_location_ids
from tillfeed.schemas import DIM_LOCATION, DIM_PRODUCT

TABLE_JOBS = {
    name: job for name, job in JOBS.items() if job.__module__ != intake.__name__
}
_RESULT_COLUMNS_PATH = Path(__file__).with_name("support") / "result_columns.txt"
RESULT_COLUMNS = dict(
    line.split(": ") for line in _RESULT_COLUMNS_PATH.read_text().splitlines()
)


@pytest.fixture
def no_broadcasts(set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize("job", TABLE_JOBS.values(), ids=TABLE_JOBS)
def test_job_output_matches_expected_schema(run, job):
    assert ", ".join(map(" ".join, run.result.dtypes)) == RESULT_COLUMNS[job.__name__]


def test_plans_avoid_cross_joins_broadcasts_and_unpartitioned_windows(runs, plans):
    for plan in plans:
        assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
        # Only the size-checked id sets that select payloads are broadcast, as rows or as a bitmap.
        assert not re.search(
            r"BroadcastHashJoin \[(?!(shiftright\()?(object|file|run)_id#)", plan
        )


@pytest.mark.parametrize("name", ["expand_report_archives"])
def test_payloads_are_not_shuffled_sorted_or_rescanned_on_rerun(
    spark, awkward_dir, tmp_path, monkeypatch, set_conf, name
):
    monkeypatch.setattr(parallel, "_SMALL_SPLITS_PER_CORE", -1)
    set_conf({"spark.sql.debug.maxToStringFields": 200})
    initial_plans, rerun_plans = [], []
    for plans in (initial_plans, rerun_plans):
        with recorded_writes(spark, plans, "formatted"):
            JOBS[name](spark, awkward_dir, tmp_path)
    assert any("content#" in plan for plan in initial_plans)
    assert not re.search(
        r"\) (Exchange|Sort)\nInput .*\bcontent#", "".join(initial_plans + rerun_plans)
    )
    assert not re.search(r"ReadSchema: .*content:binary", "".join(rerun_plans))


@pytest.mark.parametrize("lookup", ["barcode", "location", "aggregate"])
def test_hot_key_triggers_skew_join(spark, no_broadcasts, set_conf, lookup):
    set_conf(
        {
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 3_000).cast("string")
    )
    key_columns = ("product_upc", "store_code", "store", "store_name", "address")
    df = spark.range(0, 60_000, numPartitions=8).withColumns(
        dict.fromkeys(key_columns, key)
    )
    df = df.withColumn("product", F.md5(F.col("id").cast("string")))
    if lookup == "barcode":
        joined = match_products(df, make_df(spark, DIM_PRODUCT, [(1, "hot")]))
    elif lookup == "location":
        joined = resolve_location_ids(df, make_df(spark, DIM_LOCATION, [(1, 2, "hot")]))
    else:
        joined = join_aggregate(df, df.groupBy("store").count(), ["store"])
    assert joined.toArrow().num_rows == 60_000
    assert "SortMergeJoin(skew=true)" in explain(joined)


def test_header_detection_and_mapping_use_no_join_or_window(spark, awkward_dir):
    plans = []
    with recorded_writes(spark, plans):
        plans.append(explain(files.map_feed_columns(spark, awkward_dir)))
    plan = "".join(plans)
    assert not re.search("Join|Window", plan) and plan.count("MapInArrow") == 1


def test_scans_prune_unused_columns(spark, awkward_dir):
    assert "content" not in explain(files.latest_objects(spark, awkward_dir))
    plan = explain(lines.match_products(spark, awkward_dir))
    assert (
        "ReadSchema: struct<file_id:bigint,line_no:bigint,product_upc:string>" in plan
    )
