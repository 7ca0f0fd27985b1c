"""Load staged rows into the audit, fact and weekly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.operators import resolve, restatement
from tillfeed.operators.stores import Geography
from tillfeed.parallel import run_concurrently
from tillfeed.plans.corrections import exclude_withdrawn
from tillfeed.schemas import CELL_KEY
from tillfeed.scratch import materialize
from tillfeed.sinks import tables
from tillfeed.sinks.keyed import KeyedTable
from tillfeed.sinks.lake import INITIAL_BATCH, Batch


def load_audit(batch: Batch, staged: DataFrame, geography: Geography) -> DataFrame:
    """Append staged rows to the audit table, resolving keys where possible. Skips withdrawn files."""
    staged = exclude_withdrawn(batch.lake, staged)
    return batch.append(
        tables.AUDIT, lambda: resolve.build_audit_rows(staged, geography)
    )


def load_facts(batch: Batch) -> DataFrame:
    """Select fact rows from the batch's stored audit rows and append them to the fact table."""
    return batch.append(
        tables.LOADED_FACTS, resolve.select_fact_rows(batch.read(tables.AUDIT))
    )


def load_warehouse(batch: Batch, staged: DataFrame, geography: Geography) -> DataFrame:
    """Load the audit table, then load the fact table from the stored audit rows."""
    load_audit(batch, staged, geography)
    return load_facts(batch)


def upsert_weekly_sales(
    batch: Batch, staged: DataFrame, facts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Upsert staged sales into the weekly table, which is seeded with the aggregated ``facts``.

    Returns the full table, with the action this batch applied to each row.
    """
    weekly_table = KeyedTable(batch.lake, tables.WEEKLY_FACTS, CELL_KEY)
    null_merge_columns = dict.fromkeys(("action", "file_id", "merged_in"), F.lit(None))
    initial_rows = restatement.aggregate_weekly_sales(facts).withColumns(
        null_merge_columns
    )
    incoming, _ = run_concurrently(
        batch.spark,
        lambda: materialize(restatement.aggregate_restated_sales(staged, locations)),
        lambda: weekly_table.upsert(Batch(batch.lake, INITIAL_BATCH), initial_rows),
    )
    changes = restatement.with_upsert_action(incoming, weekly_table.read())
    weekly_table.upsert(batch, changes.withColumn("merged_in", F.lit(batch.id)))
    is_current_batch = F.col("merged_in") == batch.id
    outcome_columns = {
        "action": F.when(is_current_batch, F.col("action")).otherwise("kept"),
        "file_id": F.when(is_current_batch, F.col("file_id")),
    }
    return weekly_table.read().withColumns(outcome_columns).drop("merged_in")
