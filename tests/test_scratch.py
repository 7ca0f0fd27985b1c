"""Tests for the location and cleanup of scratch tables, and for temporary config overrides."""

from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pytest

from tillfeed.scratch import (
    materialize_with_cleanup,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tillfeed.session import switched_on


def mock_session_without_scratch_dir(master: str) -> Mock:
    mock_attrs = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    return Mock(**mock_attrs, **{"sparkContext.master": master})


@pytest.mark.parametrize(
    "master", ["local-cluster[3,2,1024]", "yarn", "spark://localhost:7077"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_scratch_dir(master))


@pytest.mark.parametrize("master", ["local", "local[*]", "local[8,2]"])
def test_local_mode_falls_back_to_temp_dir(master):
    assert get_shared_folder(mock_session_without_scratch_dir(master)).startswith(
        "file:"
    )


def test_materialize_with_cleanup_keeps_only_result_until_scope_exits(spark):
    def list_scratch_tables() -> set[Path]:
        return set(Path(get_shared_folder(spark)).rglob("_SUCCESS"))

    before = list_scratch_tables()
    with scratch_scope(spark):
        odd_df = materialize_with_cleanup(
            spark, lambda: materialize(spark.range(6)).filter("id % 2 = 1")
        )
        assert sorted(row.id for row in odd_df.collect()) == [1, 3, 5]
        assert len(list_scratch_tables() - before) == 1
    assert list_scratch_tables() == before


def test_config_flag_stays_enabled_until_last_overlapping_context_exits(spark):
    key = "spark.sql.cbo.enabled"
    first = ExitStack()
    second = ExitStack()
    first.enter_context(switched_on(spark, key))
    second.enter_context(switched_on(spark, key))
    first.close()
    assert spark.conf.get(key) == "true"
    second.close()
    assert spark.conf.get(key) == "false"
