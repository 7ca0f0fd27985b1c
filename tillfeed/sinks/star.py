"""A view of the star schema that combines the current input tables with rows added by flows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.operators.keys import GENERATED_ID_OFFSET
from tillfeed.schemas import BATCH_ID, Table
from tillfeed.sinks.lake import Batch, Lake

# Id suffix of the batches that copy input table rows into the lake.
LISTED_SUFFIX = "-listed"


@dataclass(frozen=True)
class StarSchema:
    """Manually maintained input tables (``listed``), which may change at any time, plus a lake.

    Flows only append to the lake.
    """

    lake: Lake
    listed: Callable[[Table], DataFrame]

    def read(self, table: Table) -> DataFrame:
        """Union a dimension's input and added rows. For a generated id in both, the input wins."""
        input_df = self.listed(table)
        if not self._adding_batches(table):
            return input_df
        lake_only_df = self.added(table).join(
            _filter_generated_rows(input_df), table.columns[0], "left_anti"
        )
        return input_df.unionByName(lake_only_df)

    def added(self, table: Table) -> DataFrame:
        """Return the rows that flows have added to a dimension."""
        return self.lake.read(table, self._adding_batches(table)).drop(BATCH_ID)

    def adopt(self, batch: Batch, table: Table) -> None:
        """Copy new input rows into the lake, so that it has every id that facts may reference.

        Raises ``ValueError`` if an input row reuses the id of a different, flow-added row, since
        that row's facts would then be misattributed.
        """

        def get_new_input_rows() -> DataFrame:
            input_df = self.listed(table)
            key = table.columns[0]
            if not self.lake.has(table):
                return input_df
            added_df = self.added(table)
            conflict = (
                _filter_generated_rows(input_df)
                .subtract(added_df)
                .join(added_df, key, "left_semi")
                .first()
            )
            if conflict:
                raise ValueError(
                    f"{table.name} lists {key} {conflict[key]}, which a feed has taken"
                )
            return input_df.join(self.lake.read(table), key, "left_anti")

        sync_batch = Batch(self.lake, batch.id + LISTED_SUFFIX)
        if not sync_batch.holds(table.folder):
            sync_batch.append(table, get_new_input_rows)

    def grow(self, batch: Batch, table: Table, df: DataFrame) -> DataFrame:
        """Append a batch's rows to a dimension and return them as stored."""
        self.adopt(batch, table)
        return batch.append(table, df)

    def _adding_batches(self, table: Table) -> list[str]:
        return [
            name
            for name in self.lake.batch_ids(table.folder)
            if not name.endswith(LISTED_SUFFIX)
        ]


def _filter_generated_rows(dimension: DataFrame) -> DataFrame:
    return dimension.filter(F.col(dimension.columns[0]) > GENERATED_ID_OFFSET)
