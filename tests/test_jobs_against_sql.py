"""Compare each job whose result can be expressed in SQL with its reference query."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal, records, run_sql
from tillfeed import schemas
from tillfeed.jobs import dimensions, dimensions_sql, streams, streams_sql
from tillfeed.sinks import tables
from tillfeed.sinks.lake import Lake

JOB_MODULES = "mail files lines dimensions warehouse corrections streams quality sales models".split()


def iter_jobs_with_sql():
    for name in JOB_MODULES:
        job_module, sql_module = (
            import_module(f"tillfeed.jobs.{name}{suffix}") for suffix in ("", "_sql")
        )
        for job_name, job in vars(job_module).items():
            if sql := getattr(sql_module, f"{job_name.upper()}_SQL", None):
                yield pytest.param(job, sql, id=job_name)


@pytest.mark.parametrize(("job", "sql"), list(iter_jobs_with_sql()))
def test_job_matches_reference_sql(run, data_dir, sql):
    expected = run_sql(sql, data_dir)
    assert all(run.result.columns == list(row) for row in expected[:1])
    assert_rows_equal(run.result, expected)


def assert_append_only_and_get_new_rows(
    spark, data_dir, out_dir, table
) -> dict[int, dict]:
    """Assert that existing dimension rows are unchanged and return the new rows keyed by ID."""
    id_column = table.columns[0]
    initial_rows = read_rows(data_dir, table)
    max_initial_id = max(row[id_column] for row in initial_rows)
    final_rows = records(Lake(spark, out_dir).read(table).select(*table.columns))
    assert len({row[id_column] for row in final_rows}) == len(final_rows)
    assert_rows_equal(
        [row for row in final_rows if row[id_column] <= max_initial_id], initial_rows
    )
    return {
        row[id_column]: row for row in final_rows if row[id_column] > max_initial_id
    }


@pytest.mark.parametrize("job", [dimensions.upsert_states_counties])
def test_upsert_states_counties_is_idempotent(run, spark, data_dir, job):
    assert_rows_equal(
        run.result.drop("area_id"), run_sql(dimensions_sql.AREA_LOOKUP_SQL, data_dir)
    )
    rows = records(run.result)
    rerun_rows = records(job(spark, data_dir, run.out_dir))
    assert_rows_equal(
        rerun_rows,
        [{**row, "known_id": row["area_id"], "added": False} for row in rows],
    )
    assert all(row["added"] or row["area_id"] == row["known_id"] for row in rows)
    for kind, table in {
        "state": schemas.DIM_STATE,
        "county": schemas.DIM_COUNTY,
    }.items():
        new_rows = assert_append_only_and_get_new_rows(
            spark, data_dir, run.out_dir, table
        )
        assert {area_id: row[f"{kind}_name"] for area_id, row in new_rows.items()} == {
            row["area_id"]: row["name"]
            for row in rows
            if row["added"] and row["kind"] == kind
        }


@pytest.mark.parametrize("job", [dimensions.upsert_cities])
def test_upsert_cities_is_idempotent(run, spark, data_dir, job):
    assert_rows_equal(
        run.result.drop("city_id"), run_sql(dimensions_sql.CITY_LOOKUP_SQL, data_dir)
    )
    rows = records(run.result)
    assert job(spark, data_dir, run.out_dir).filter("added").isEmpty()
    new_rows = assert_append_only_and_get_new_rows(
        spark, data_dir, run.out_dir, schemas.DIM_CITY
    )
    inserted = [
        {**row, "postal_code": row["postal_code"] or None}
        for row in rows
        if row["added"]
    ]
    assert_rows_equal(new_rows.values(), inserted)
    for row in (row for row in rows if not row["added"]):
        same_name_ids = [
            i for i, city in new_rows.items() if city["city_name"] == row["city_name"]
        ]
        assert row["city_id"] == (
            min(same_name_ids) if row["known_id"] is None else row["known_id"]
        )


@pytest.mark.parametrize("job", [dimensions.insert_locations])
def test_insert_locations_is_idempotent_and_resolves_foreign_keys(
    run, spark, data_dir, job
):
    without_ids_df = run.result.drop("loc_id", "city_id", "county_id", "state_id")
    assert_rows_equal(
        without_ids_df, run_sql(dimensions_sql.ADDED_LOCATIONS_SQL, data_dir)
    )
    rows = records(run.result)
    assert job(spark, data_dir, run.out_dir).isEmpty()
    assert_rows_equal(
        assert_append_only_and_get_new_rows(
            spark, data_dir, run.out_dir, schemas.DIM_LOCATION
        ).values(),
        rows,
    )
    for table in (schemas.DIM_CITY, schemas.DIM_COUNTY, schemas.DIM_STATE):
        dim_name = table.name.removeprefix("dim_")
        new_rows = assert_append_only_and_get_new_rows(
            spark, data_dir, run.out_dir, table
        )
        for row in rows:
            dim_id = row[f"{dim_name}_id"]
            known_id = row[f"known_{dim_name}_id"]
            if row[dim_name] is None or known_id is not None:
                assert dim_id == known_id
            else:
                assert new_rows[dim_id][f"{dim_name}_name"] == row[dim_name]


@pytest.mark.parametrize("job", [dimensions.insert_products])
def test_insert_products_is_idempotent(run, spark, data_dir, job):
    assert_rows_equal(
        run.result.drop("prod_id"), run_sql(dimensions_sql.ADDED_PRODUCTS_SQL, data_dir)
    )
    assert job(spark, data_dir, run.out_dir).isEmpty()
    assert_rows_equal(
        run.result,
        assert_append_only_and_get_new_rows(
            spark, data_dir, run.out_dir, schemas.DIM_PRODUCT
        ).values(),
    )


@pytest.mark.parametrize("job", [dimensions.dimension_alert_digests])
def test_digest_counts_match_alert_item_rows(run, spark):
    items_df = Lake(spark, run.out_dir).read(tables.DIMENSION_ALERT_ITEMS)
    counts_df = items_df.groupBy("vendor", "kind").count()
    assert_rows_equal(counts_df.withColumnRenamed("count", "n_items"), run.result)


@pytest.mark.parametrize("job", [streams.stream_grow_products])
def test_product_stream_inserts_same_products_as_batch_job(run, spark, data_dir):
    assert_rows_equal(
        run.result.drop("prod_id"), run_sql(dimensions_sql.ADDED_PRODUCTS_SQL, data_dir)
    )
    assert_rows_equal(
        run.result,
        assert_append_only_and_get_new_rows(
            spark, data_dir, run.out_dir, schemas.DIM_PRODUCT
        ).values(),
    )


@pytest.mark.parametrize("job", [streams.stream_grow_stores])
def test_store_stream_inserts_each_new_store_and_code_pair(run, data_dir):
    expected = run_sql(streams_sql.GROWN_STORES_SQL, data_dir)
    assert_rows_equal(run.result.drop("n_added"), expected)
    upper_bounds = {
        (row["store"], row["store_code"]): row["at_most"] for row in expected
    }
    for row in run.result.collect():
        assert 1 <= row.n_added <= upper_bounds[row.store, row.store_code]
