"""Extract individual files from downloaded report archives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillfeed.codecs.archive import unpack
from tillfeed.codecs.batches import flat_map_rows


def expand_archives(runs: DataFrame) -> DataFrame:
    """Return one row per file in each run's download, or one with a failure reason in ``status``.

    ZIP member paths are flattened, nested archives are not extracted, and other files pass through.
    Duplicate runs are extracted again, since deduplicating afterwards avoids shuffling their bytes.
    """
    return flat_map_rows(
        runs.select("run_id", "file_name", "content"),
        unpack,
        ["file_name", "content"],
        "member_no int, status string, file_name string, content binary",
        weigh=lambda member: len(member.content or b""),
    )
