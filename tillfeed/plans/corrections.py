"""Corrections to a loaded warehouse: merging duplicate dimension rows and withdrawing files.

Each correction publishes its planned changes first, so a restart applies exactly the same changes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.analytics import consolidation
from tillfeed.analytics.consolidation import (
    LOCATION_DIMENSION,
    PRODUCT_DIMENSION,
    DimensionSpec,
)
from tillfeed.parallel import run_concurrently
from tillfeed.schemas import BATCH_ID, FILE_KEY, Table
from tillfeed.scratch import materialize_with_metrics
from tillfeed.sinks import tables
from tillfeed.sinks.lake import Batch, Lake


def deduplicate_star(
    batch: Batch, facts: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Publish the full star schema with deduplicated dimensions; return a summary per dimension row."""
    sources = {PRODUCT_DIMENSION: products, LOCATION_DIMENSION: locations}
    targets = {
        PRODUCT_DIMENSION: tables.MERGED_PRODUCTS,
        LOCATION_DIMENSION: tables.MERGED_LOCATIONS,
    }

    def build_id_mappings() -> list[DataFrame]:
        actions = (
            partial(consolidation.kept_ids, df, dimension)
            for dimension, df in sources.items()
        )
        return run_concurrently(batch.spark, *actions)

    def merge_dimension(dimension: DimensionSpec) -> DataFrame:
        build_rows = partial(
            consolidation.merged_rows, sources[dimension], id_mapping, dimension
        )
        return batch.append(targets[dimension], build_rows)

    def remap_facts() -> DataFrame:
        with_product_ids = consolidation.remap_to_surviving_ids(
            facts, id_mapping, PRODUCT_DIMENSION
        )
        return consolidation.remap_to_surviving_ids(
            with_product_ids, id_mapping, LOCATION_DIMENSION
        )

    id_mapping = batch.append(tables.SURVIVOR_IDS, build_id_mappings)
    merged = dict(
        zip(
            sources,
            run_concurrently(
                batch.spark, *(partial(merge_dimension, d) for d in sources)
            ),
        )
    )
    batch.append(tables.MERGED_FACTS, remap_facts)
    return batch.append(
        tables.MERGES, consolidation.summarize_merges(facts, id_mapping, merged)
    )


def withdraw_files(batch: Batch, files: DataFrame) -> None:
    """Delete each given ``file_id`` and ``vendor`` from the lake's staging, audit and fact tables.

    Only the affected batches are rewritten, and the deleted facts are archived in a separate table.
    Later loads skip these files, even if they had not been loaded yet.
    """
    lake = batch.lake
    files_to_withdraw = exclude_withdrawn(
        lake, files.select(*FILE_KEY).dropna().distinct()
    )
    files_to_withdraw = batch.append(tables.WITHDRAWN_FILES, files_to_withdraw)
    if not batch.total(tables.WITHDRAWN_FILES):
        return

    def read_affected_rows(
        table: Table, batch_ids: list[str] | None = None
    ) -> DataFrame:
        return lake.read(table, batch_ids).join(
            files_to_withdraw, FILE_KEY, "left_semi"
        )

    def find_affected_batches(table: Table, skip_ids: set[str]) -> set[str]:
        """Return the ids of batches with rows from the withdrawn files, excluding ``skip_ids``."""
        ids_to_scan = [
            batch_id
            for batch_id in lake.batch_ids(table.folder)
            if batch_id not in skip_ids
        ]
        rows = (
            read_affected_rows(table, ids_to_scan).select(BATCH_ID).distinct().collect()
            if ids_to_scan
            else []
        )
        return {batch_id for (batch_id,) in rows}

    def delete_rows(table: Table, batch_ids: set[str]) -> None:
        for batch_id in sorted(batch_ids):
            affected_batch = Batch(lake, batch_id)
            affected_batch.revise(
                table,
                affected_batch.read(table).join(
                    files_to_withdraw, FILE_KEY, "left_anti"
                ),
            )

    removed_facts, metrics = materialize_with_metrics(
        read_affected_rows(tables.LOADED_FACTS), batch_ids=F.collect_set(BATCH_ID)
    )
    batch.append(tables.WITHDRAWN_FACTS, removed_facts)
    fact_batch_ids = set(metrics["batch_ids"])
    # Delete facts first, so an interrupted withdrawal never leaves a fact without its audit row.
    delete_rows(tables.LOADED_FACTS, fact_batch_ids)
    # A batch's facts are derived from its own audit rows, so those batches need no scan.
    audit_batch_ids = fact_batch_ids.intersection(lake.batch_ids(tables.AUDIT.folder))
    delete_rows(
        tables.AUDIT,
        audit_batch_ids | find_affected_batches(tables.AUDIT, fact_batch_ids),
    )
    # A load is usually staged under the same batch id, and one matching row is enough to confirm it.
    candidate_ids = fact_batch_ids.intersection(lake.batch_ids(tables.STAGING.folder))
    staging_batch_ids = {
        batch_id
        for batch_id in candidate_ids
        if not read_affected_rows(tables.STAGING, [batch_id]).isEmpty()
    }
    delete_rows(
        tables.STAGING,
        staging_batch_ids | find_affected_batches(tables.STAGING, fact_batch_ids),
    )


def exclude_withdrawn(lake: Lake, df: DataFrame) -> DataFrame:
    """Return the rows whose file has not been withdrawn from the lake."""
    if not lake.has(tables.WITHDRAWN_FILES):
        return df
    remaining = df.join(lake.read(tables.WITHDRAWN_FILES), FILE_KEY, "left_anti")
    return remaining.select(*df.columns)


def summarize_withdrawals(lake: Lake) -> DataFrame:
    """Return totals of removed and remaining facts for each vendor and week that has either."""
    removed_facts = lake.read(tables.WITHDRAWN_FACTS).selectExpr(
        "vendor",
        "trans_date",
        "file_id AS removed_file",
        "trans_qty AS removed_qty",
        "total_sales AS removed_sales",
    )
    facts = lake.read(tables.LOADED_FACTS).unionByName(
        removed_facts, allowMissingColumns=True
    )
    return facts.groupBy("vendor", F.col("trans_date").alias("week_ending")).agg(
        F.count_distinct("removed_file").alias("n_files_removed"),
        F.count("removed_file").alias("n_removed"),
        F.sum("removed_qty").alias("removed_qty"),
        F.sum("removed_sales").alias("removed_sales"),
        F.count_if(F.isnull("removed_file")).alias("n_rows"),
        *(F.sum(name).alias(name) for name in consolidation.MEASURE_COLUMNS),
    )
