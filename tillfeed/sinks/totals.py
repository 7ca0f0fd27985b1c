"""Control totals collected as observed metrics during a write, avoiding an extra scan."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillfeed.folders import Folder
from tillfeed.schemas import Table

N_ROWS = "n_rows"
TOTALS_DDL = "table_name string, batch_id string, total string, value decimal(38,4)"

Totals = dict[str, Decimal]

_log = logging.getLogger(__name__)


def write_with_totals(dfs: Iterable[DataFrame], table: Table, path: str) -> Totals:
    """Write the DataFrames sequentially to a new directory and return their combined totals.

    The write tasks compute the totals, and retried tasks are not double-counted. A null sum is
    reported as 0.
    """
    aggregates = [F.expr(total) for total in (f"count(*) AS {N_ROWS}", *table.totals)]
    totals: Totals = {}
    for df in dfs:
        observation = Observation()
        writer = df.observe(observation, *aggregates).write.partitionBy(
            *table.partition_by
        )
        writer.mode("append" if totals else "error").parquet(path)
        for name, value in observation.get.items():
            totals[name] = totals.get(name, 0) + Decimal(value or 0)
    return totals


def write_totals(
    file: Folder, table: Table, batch_id: str, totals: Mapping[str, Decimal]
) -> None:
    """Write a batch's control totals as JSON Lines and log them."""
    metadata = {"table_name": table.name, "batch_id": batch_id}
    lines = [
        json.dumps({**metadata, "total": name, "value": f"{n:f}"})
        for name, n in totals.items()
    ]
    file.write_text("\n".join(lines))
    _log.info(
        "%s %s: %s",
        table.name,
        batch_id,
        ", ".join(f"{k}={n}" for k, n in totals.items()),
    )


def read_totals(file: Folder) -> Totals:
    records = map(json.loads, file.read_text().splitlines())
    return {record["total"]: Decimal(record["value"]) for record in records}
