"""A data lake of append-only Parquet tables, each partitioned by ``batch_id``.

A batch is written to a draft directory, moved into its table, and then given a commit marker.
``Lake.read`` only sees committed batches, so writes are atomic even on an object store, where a
move can be interrupted. The next run resumes such a move, and a committed batch is never rewritten.
This makes replays and restarts idempotent without deletes. Concurrent writers are not supported.

A correction republishes a batch in a numbered lake under ``revisions``, superseding the original.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillfeed.folders import Folder
from tillfeed.schemas import BATCH_ID, Table
from tillfeed.scratch import new_scratch_path, materialize, scratch_scope
from tillfeed.sinks import totals

# Id of the batch that holds a table's initial rows. It sorts before every flow's batch ids.
INITIAL_BATCH = "0-start"
# Internal directories that track write progress.
DRAFTS = "_drafts"
COMMITS = "_commits"
FINISHED = "_finished"
CHECKPOINTS = "_checkpoints"
TOTALS, REVISIONS = "batch_totals", "revisions"

Rows = DataFrame | Callable[[], DataFrame | Iterable[DataFrame]]


class Lake:
    """The tables under ``root``; without one, under a new folder in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def has(self, table: Table) -> bool:
        return bool(self.batch_ids(table.folder))

    def batch_ids(self, folder: str) -> list[str]:
        """Return the ids of the batches committed in ``folder``, in order."""
        names = Folder(self.spark, self.path(f"{COMMITS}/{folder}")).names()
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{BATCH_ID}=")
        ]

    def read(self, table: Table, batch_ids: list[str] | None = None) -> DataFrame:
        """Read all committed batches, or only ``batch_ids``, including the ``batch_id`` column."""
        ids = self.batch_ids(table.folder) if batch_ids is None else batch_ids
        if not ids:
            types = {**table.types, BATCH_ID: "string"}
            nulls = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
            )
            return self.spark.range(1).selectExpr(*nulls).limit(0)
        lake_by_id = dict.fromkeys(ids, self)
        for revision in self.revisions(table):
            lake_by_id.update(
                dict.fromkeys(
                    lake_by_id.keys() & revision.batch_ids(table.folder), revision
                )
            )
        dfs = (
            self.spark.read.schema(f"{table.ddl}, {BATCH_ID} string")
            .option("basePath", lake.path(table.folder))
            .parquet(
                *(
                    Batch(lake, b).path(table.folder)
                    for b in ids
                    if lake_by_id[b] is lake
                )
            )
            for lake in dict.fromkeys(lake_by_id.values())
        )
        return reduce(DataFrame.union, dfs)

    def revisions(self, table: Table) -> list[Lake]:
        """Return one lake per revision number of the table's batches, oldest first."""
        folder = self.path(f"{REVISIONS}/{table.name}")
        return [
            Lake(self.spark, f"{folder}/{name}")
            for name in Folder(self.spark, folder).names()
        ]

    def totals(self, *tables: Table) -> DataFrame:
        """Return one row per committed batch and control total, as recorded before any revision."""
        paths = [
            Batch(self, batch_id).totals_path(table)
            for table in tables
            for batch_id in self.batch_ids(table.folder)
        ]
        return self.spark.read.schema(totals.TOTALS_DDL).json(paths)

    def pending(self, source: str, target: str) -> list[Batch]:
        """Return the batches committed by any job in folder ``source`` but not in ``target``."""
        processed = set(self.batch_ids(target))
        return [
            Batch(self, name)
            for name in self.batch_ids(source)
            if name not in processed
        ]

    def recall(self, table: Table, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return the committed rows that match ``df`` on ``keys``, using a left semi join.

        When ``df`` is small, the table's history is scanned but never shuffled.
        """
        if not self.has(table):
            return self.read(table)
        return self.read(table).join(
            materialize(df.select(*keys).distinct()), keys, "left_semi"
        )

    @contextmanager
    def batch(self, batch_id: str | int) -> Iterator[Batch]:
        """Open the batch with this id, and clean up the block's scratch data on exit."""
        if not re.fullmatch(r"[\w-]+", str(batch_id), re.ASCII):
            raise ValueError(
                f"a batch id consists of letters, digits, _ and -: {batch_id!r}"
            )
        with scratch_scope(self.spark):
            yield Batch(self, str(batch_id))

    @contextmanager
    def next_batch(self, flow: str) -> Iterator[Batch]:
        """Resume the flow's unfinished batch if its last run was interrupted, or open a new one."""
        finished_dir = self.path(f"{FINISHED}/{flow}")
        with self.batch(
            f"{flow}-{len(Folder(self.spark, finished_dir).names()):010d}"
        ) as batch:
            yield batch
        Folder(self.spark, f"{finished_dir}/{batch.id}").make()


@dataclass(frozen=True)
class Batch:
    """A unit of work that adds at most one partition to each table in a lake."""

    lake: Lake
    id: str

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def path(self, folder: str) -> str:
        return self.lake.path(f"{folder}/{BATCH_ID}={self.id}")

    def holds(self, folder: str) -> bool:
        return Folder(self.spark, self.path(f"{COMMITS}/{folder}")).exists()

    def mark(self, folder: str) -> None:
        """Write the commit marker for ``folder``. A marker without data records completed steps."""
        Folder(self.spark, self.path(f"{COMMITS}/{folder}")).make()

    def publish(self, folder: str, write: Callable[[str], None]) -> None:
        """Call ``write`` on a draft path and commit it as a partition of ``folder``. Idempotent."""
        if self.holds(folder):
            return
        target = Folder(self.spark, self.path(folder))
        drafts_dir = self.path(f"{DRAFTS}/{folder}")
        # If the target exists, the last attempt finished writing and its move has already started.
        is_new = not target.exists()
        attempt_dir = (
            f"{drafts_dir}/{len(Folder(self.spark, drafts_dir).names()) + is_new}"
        )
        if is_new:
            Folder(self.spark, f"{attempt_dir}/begun").make()
            write(f"{attempt_dir}/rows")
        Folder(self.spark, f"{attempt_dir}/rows").move_to(target)
        self.mark(folder)

    def append(self, table: Table, rows: Rows) -> DataFrame:
        """Idempotently append ``rows``, cast to the table's schema, and return the stored batch.

        If building the rows triggers Spark jobs, pass a callable so that a replay skips those too.
        It may yield several DataFrames, each of which is written before the next is requested.
        """

        def write(path: str) -> None:
            data = rows() if callable(rows) else rows
            dfs = [data] if isinstance(data, DataFrame) else data
            batch_totals = totals.write_with_totals(
                (_conform_to_table(df, table) for df in dfs), table, path
            )
            totals_file = Folder(self.spark, self.totals_path(table))
            totals.write_totals(totals_file, table, self.id, batch_totals)

        self.publish(table.folder, write)
        return self.read(table)

    def totals_path(self, table: Table) -> str:
        return self.lake.path(f"{TOTALS}/{table.name}.{self.id}.json")

    def total(self, table: Table, name: str = totals.N_ROWS) -> Decimal:
        """Return a control total for the rows this batch appended, without running a Spark job."""
        return totals.read_totals(Folder(self.spark, self.totals_path(table)))[name]

    def revise(self, table: Table, df: DataFrame) -> None:
        """Publish a revision that supersedes this batch's rows. Earlier files are retained."""
        version = len(self._versions(table))
        lake = Lake(
            self.spark, self.lake.path(f"{REVISIONS}/{table.name}/{version:05d}")
        )
        Batch(lake, self.id).append(table, df)

    def read(self, table: Table) -> DataFrame:
        latest = self._versions(table)[-1]
        return self.spark.read.schema(table.ddl).parquet(latest.path(table.folder))

    def _versions(self, table: Table) -> list[Batch]:
        revisions = (Batch(lake, self.id) for lake in self.lake.revisions(table))
        return [self, *(batch for batch in revisions if batch.holds(table.folder))]


def _conform_to_table(df: DataFrame, table: Table) -> DataFrame:
    casts = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items()
    )
    typed = df.selectExpr(*casts)
    if table.partition_by:
        typed = typed.hint("rebalance", *table.partition_by)
    return typed.sortWithinPartitions(*table.sort_by) if table.sort_by else typed
