"""Tests for streaming jobs with out-of-order input batches and restarts between them."""

from __future__ import annotations

import random
import shutil
from datetime import date, datetime, timedelta

import pytest

from tests.support.builders import add_rows, read_rows, stored
from tests.support.compare import assert_rows_equal, run_sql, to_sorted_tuples
from tests.support.one_by_one import OneByOne
from tillfeed import schemas
from tillfeed.jobs import dimensions_sql, streams, streams_sql, warehouse_sql
from tillfeed.operators.stores import GEOGRAPHY_TABLES
from tillfeed.sinks import tables
from tillfeed.sinks.lake import Lake
from tillfeed.sources.inputs import FILES_PER_CORE, InputReader
from tillfeed.streaming.ingest import start_warehouse_load


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "out")


@pytest.fixture
def in_two_arrivals(spark, awkward_dir, tmp_path, lake, crash_before):
    """Run a job on half of a table, then inject a crash on the other half and resume.

    Finally, force Spark to replay the last micro-batch, as if it had stopped just before commit.
    """

    def run(job, table, crash_at, split_key: str | None = None):
        input_dir = tmp_path / "in"
        shutil.copytree(
            awkward_dir, input_dir, ignore=shutil.ignore_patterns(table.folder)
        )
        halves = [], []
        for index, row in enumerate(read_rows(awkward_dir, table)):
            random.Random(row[split_key] if split_key else index).choice(halves).append(
                row
            )
        add_rows(input_dir, table, halves[0])
        job(spark, input_dir, lake.root)
        add_rows(input_dir, table, halves[1])
        with crash_before(crash_at):
            job(spark, input_dir, lake.root)
        job(spark, input_dir, lake.root)
        replay_dir = tmp_path / "replayed"
        shutil.copytree(lake.root, replay_dir, ignore=_ignore_last_commit)
        return job(spark, input_dir, replay_dir)

    return run


def _ignore_last_commit(folder: str, names: list[str]) -> list[str]:
    return ["1", ".1.crc"] if folder.endswith("commits") else []


def test_mail_is_routed_exactly_once(in_two_arrivals, awkward_dir):
    job = streams.stream_route_mail
    result = in_two_arrivals(job, schemas.STORED_OBJECTS, tables.MAIL_OUTCOMES)
    assert_rows_equal(result, OneByOne(awkward_dir).messages)


def test_csv_files_are_staged_exactly_once(in_two_arrivals, awkward_dir):
    job = streams.stream_autoload_staging
    result = in_two_arrivals(job, schemas.STORED_OBJECTS, tables.STAGING)
    assert_rows_equal(result, OneByOne(awkward_dir).staged_records())


def test_deliveries_and_weeks_are_transformed_exactly_once(
    spark, in_two_arrivals, awkward_dir, lake
):
    job = streams.stream_transform_landing
    result = in_two_arrivals(job, schemas.STORED_OBJECTS, tables.CANONICAL_ROWS)
    assert_rows_equal(result, job(spark, awkward_dir))
    same_chain_df = lake.read(tables.CANONICAL_ROWS).filter(
        "vendor IN ('bravo', 'delta')"
    )
    week_file_pairs = to_sorted_tuples(
        same_chain_df.select("week_ending", "file_id").distinct()
    )
    assert len(week_file_pairs) == len(dict(week_file_pairs)) > 0


def test_each_insert_is_emitted_exactly_once(
    spark, in_two_arrivals, awkward_dir, tmp_path, lake
):
    job = streams.stream_staging_changes
    result = in_two_arrivals(job, schemas.STAGED_ROWS, tables.STAGING_CHANGES)
    assert_rows_equal(
        result, run_sql(streams_sql.STREAM_STAGING_CHANGES_SQL, awkward_dir)
    )
    job(spark, tmp_path / "in", lake.root)
    assert len(lake.batch_ids(tables.STAGING_CHANGES.folder)) == 2


def test_audit_and_fact_tables_match_batch_load(in_two_arrivals, awkward_dir, lake):
    job = streams.stream_load_warehouse
    result = in_two_arrivals(job, schemas.STAGED_ROWS, tables.LOADED_FACTS)
    assert_rows_equal(result, run_sql(warehouse_sql.LOAD_FACT_SQL, awkward_dir))
    audit = lake.read(tables.AUDIT).select(*tables.AUDIT_COLUMNS)
    assert_rows_equal(audit, run_sql(warehouse_sql.LOAD_AUDIT_SQL, awkward_dir))


def test_weekly_totals_count_each_row_once(in_two_arrivals, awkward_dir):
    job = streams.stream_weekly_totals
    result = in_two_arrivals(job, schemas.STAGED_ROWS, tables.WEEKLY_TOTALS)
    assert_rows_equal(
        result, run_sql(streams_sql.STREAM_WEEKLY_TOTALS_SQL, awkward_dir)
    )


def test_reporting_periods_are_independent_of_arrival_order(
    in_two_arrivals, awkward_dir
):
    job = streams.stream_reporting_spells
    result = in_two_arrivals(job, schemas.STAGED_ROWS, tables.REPORTING_PERIODS)
    assert_rows_equal(
        result, run_sql(streams_sql.STREAM_REPORTING_SPELLS_SQL, awkward_dir)
    )


def test_stores_are_inserted_once_with_unique_ids(in_two_arrivals, awkward_dir, lake):
    result = in_two_arrivals(
        streams.stream_grow_stores, schemas.FEED_LINES, schemas.DIM_LOCATION
    )
    expected = run_sql(streams_sql.GROWN_STORES_SQL, awkward_dir)
    assert_rows_equal(result.drop("n_added"), expected)
    upper_bounds = {
        (row["store"], row["store_code"]): row["at_most"] for row in expected
    }
    assert all(
        row.n_added <= upper_bounds[row.store, row.store_code]
        for row in result.collect()
    )
    for table in GEOGRAPHY_TABLES:
        ids = to_sorted_tuples(lake.read(table), table.columns[0])
        assert len(ids) == len(set(ids)) > 0


def test_barcodes_are_inserted_once_with_unique_ids(in_two_arrivals, awkward_dir, lake):
    job = streams.stream_grow_products
    result = in_two_arrivals(
        job, schemas.FEED_LINES, schemas.DIM_PRODUCT, split_key="file_id"
    )
    assert_rows_equal(
        result.select("upc"), run_sql(dimensions_sql.ADDED_PRODUCTS_SQL, awkward_dir)
    )
    ids = to_sorted_tuples(lake.read(schemas.DIM_PRODUCT), "prod_id")
    assert len(ids) == len(set(ids))


def test_mail_to_fact_pipeline_loads_each_delivery_exactly_once(
    in_two_arrivals, awkward_dir
):
    result = in_two_arrivals(
        streams.stream_mail_to_fact, schemas.STORED_OBJECTS, tables.AUDIT
    )
    reference = OneByOne(awkward_dir)
    loaded = result.select("vendor", "week_ending", "n_files")
    assert_rows_equal(loaded, reference.load_totals(reference.mailed))


def test_late_row_merges_two_reporting_periods(spark, tmp_path, lake):
    def run_batch(*days: int) -> list[tuple]:
        times = (datetime(2026, 1, 1) + timedelta(days=day) for day in days)
        rows = [{"vendor": "v", "store_code": "7", "loaded_at": ts} for ts in times]
        add_rows(tmp_path / "in", schemas.STAGED_ROWS, rows)
        return to_sorted_tuples(
            streams.stream_reporting_spells(spark, tmp_path / "in", lake.root), "n_rows"
        )

    assert run_batch(0, 28, 28) == [(1,), (2,)]
    assert run_batch(14) == [(4,)]


def test_scheduled_load_picks_up_dimension_changes_between_batches(
    spark, tmp_path, lake
):
    input_dir = tmp_path / "in"
    sale = {"week_ending": date(2026, 1, 3), "prod_id": 0, "store_name": "North Metro"}
    for table in GEOGRAPHY_TABLES:
        add_rows(input_dir, table)
    add_rows(input_dir, schemas.STAGED_ROWS, [sale])
    inputs = InputReader(spark, input_dir)
    query = start_warehouse_load(
        inputs.stream(schemas.STAGED_ROWS), lake, inputs.read, "1 second"
    )
    try:
        query.processAllAvailable()
        add_rows(input_dir, schemas.DIM_LOCATION, [(5, 2, "NORTH METRO")])
        add_rows(input_dir, schemas.STAGED_ROWS, [sale])
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(lake.read(tables.LOADED_FACTS), "loc_id") == [(5,), (None,)]


def test_stream_can_consume_upstream_staging_table(spark, tmp_path, lake):
    for object_id in (1, 2):
        new_object = stored(
            object_id, "pos_transformed/alpha/t/rows.csv", b"Sales\n1.5\n1.5\n"
        )
        add_rows(tmp_path / "in", schemas.STORED_OBJECTS, [new_object])
        streams.stream_autoload_staging(spark, tmp_path / "in", tmp_path / "staging")
        totals = streams.stream_staging_changes(spark, tmp_path / "staging", lake.root)
    assert to_sorted_tuples(totals, "file_id", "n_rows", "total_sales") == [
        (1, 2, 3),
        (2, 2, 3),
    ]


def test_large_backlog_is_processed_in_multiple_batches(spark, tmp_path, lake):
    n_files = FILES_PER_CORE * spark.sparkContext.defaultParallelism + 1
    for _ in range(n_files):
        add_rows(tmp_path / "in", schemas.STAGED_ROWS, [(1, "alpha")])
    totals = streams.stream_staging_changes(spark, tmp_path / "in", lake.root)
    assert to_sorted_tuples(totals, "n_rows") == [(n_files,)]
    assert len(lake.batch_ids(tables.STAGING_CHANGES.folder)) == 2
