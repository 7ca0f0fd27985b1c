"""Tests for diagnosing, recovering and profiling landed files, and reading legacy workbooks."""

from __future__ import annotations

import shutil

import pytest

from tests.support import second_look
from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal, records, to_sorted_tuples
from tests.support.shop import land
from tillfeed import schemas
from tillfeed.codecs.legacy_workbook import read_xls_rows
from tillfeed.jobs import files
from tillfeed.sources.grids import NULL_MARKERS


@pytest.mark.parametrize("job", [files.explain_rejected_files])
def test_each_fault_is_reported_once(run, spark, data_dir, one_by_one, job):
    for result in (run.result, job(spark, data_dir, run.out_dir)):
        assert_rows_equal(
            result.drop("message"), second_look.expected_faults(one_by_one)
        )
    assert all(row["message"].strip() for row in records(run.result))


@pytest.mark.parametrize("job", [files.recover_rejected_files])
def test_rejected_files_are_revalidated(run, one_by_one):
    assert_rows_equal(run.result, second_look.recoveries(one_by_one))


@pytest.mark.parametrize("job", [files.profile_feed_columns])
def test_raw_columns_are_profiled(run, one_by_one):
    assert_rows_equal(run.result, second_look.expected_column_profiles(one_by_one))


@pytest.mark.parametrize("job", [files.read_legacy_store])
def test_each_xls_workbook_yields_its_cells_once_or_one_error(run, data_dir):
    cells, corrupt_ids = [], []
    for record in read_rows(data_dir, schemas.LEGACY_OBJECTS):
        object_id, key, _, content = record.values()
        if not (key.startswith("pos-files/") and key.lower().endswith(".xls")):
            continue
        try:
            rows = list(read_xls_rows(content))
        except Exception:
            corrupt_ids.append((object_id,))
        else:
            cells += [
                (object_id, r, c, cell) for r, row in rows for c, cell in enumerate(row)
            ]
    expected = sorted(cell for cell in cells if cell[-1] not in NULL_MARKERS)
    assert (
        expected
        and sorted(to_sorted_tuples(run.result.filter("error IS NULL").drop("error")))
        == expected
    )
    error_ids = to_sorted_tuples(
        run.result.filter("error != '' AND cell IS NULL"), "object_id"
    )
    assert corrupt_ids and sorted(error_ids) == sorted(corrupt_ids)
