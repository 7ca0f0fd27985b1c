"""Tests for totals collected during writes and for distributed sorted string aggregation."""

from __future__ import annotations

import logging
import os
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support.compare import to_sorted_tuples
from tests.support.plans import recorded_jobs
from tillfeed.operators.listings import concat_sorted_items, concat_sorted_ranges
from tillfeed.schemas import Table
from tillfeed.sinks.lake import Batch, Lake

AMOUNTS_TABLE = Table("amounts", "id decimal(18,4)", totals=("sum(id) AS amount",))


def test_totals_are_collected_during_write(spark, tmp_path, caplog):
    batch = Batch(Lake(spark, tmp_path), "b")
    with recorded_jobs(spark) as jobs, caplog.at_level(logging.INFO, "tillfeed"):
        batch.append(AMOUNTS_TABLE, spark.range(5).selectExpr("id / 8 AS id"))
        batch.append(AMOUNTS_TABLE, spark.range(99))
        assert (batch.total(AMOUNTS_TABLE), batch.total(AMOUNTS_TABLE, "amount")) == (
            5,
            Decimal("1.25"),
        )
    assert len(jobs) == 1 and "amounts b: n_rows=5, amount=1.25" in caplog.text


def test_totals_sum_across_parts_and_are_zero_for_empty_batch(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    assert lake.totals(AMOUNTS_TABLE).collect() == []
    Batch(lake, "none").append(AMOUNTS_TABLE, lake.read(AMOUNTS_TABLE))
    Batch(lake, "parts").append(AMOUNTS_TABLE, lambda: map(spark.range, (0, 3, 4)))
    assert to_sorted_tuples(
        lake.totals(AMOUNTS_TABLE), "batch_id", "total", "value"
    ) == [
        ("none", "amount", 0),
        ("none", "n_rows", 0),
        ("parts", "amount", 9),
        ("parts", "n_rows", 7),
    ]


def test_totals_exclude_failed_task_attempts_and_crashed_runs(
    spark, tmp_path, crash_before
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    batch = Batch(Lake(spark, tmp_path), "b")
    with crash_before(AMOUNTS_TABLE):
        batch.append(AMOUNTS_TABLE, spark.range(7))
    assert batch.lake.totals(AMOUNTS_TABLE).collect() == []
    batch.append(
        AMOUNTS_TABLE,
        spark.range(0, 10, 1, 2).mapInArrow(fail_first_attempt, "id long"),
    )
    assert (batch.total(AMOUNTS_TABLE), batch.total(AMOUNTS_TABLE, "amount")) == (
        10,
        45,
    )


def test_skewed_group_is_sorted_across_range_partitions(spark, set_conf):
    set_conf({"spark.sql.shuffle.partitions": 30, "spark.sql.adaptive.enabled": False})
    item = F.nullif(
        F.concat(F.lit("é"), (F.hash("id") % 2000).cast("string")), F.lit("é7")
    )
    group = F.when(F.col("id") % 3 > 0, F.col("id") % 50)
    items = spark.range(30_000).select(group.alias("group"), item.alias("item"))
    expected = {}
    for key, text in sorted(
        to_sorted_tuples(items.dropna(subset="item")), key=lambda row: row[1]
    ):
        expected.setdefault(key, []).append(text)
    actual = to_sorted_tuples(concat_sorted_items(items, ["group"], "item", ","))
    assert {key: text.split(",") for key, text in actual} == expected
    ranges = to_sorted_tuples(
        concat_sorted_ranges(items, ["group"], "item", ","), "text"
    )
    assert max(text.count(",") for (text,) in ranges) < len(expected[None]) / 5
