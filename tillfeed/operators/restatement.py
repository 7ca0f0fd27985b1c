"""Weekly sales aggregates, where a resent file replaces earlier values instead of adding to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.operators.resolve import (
    select_fact_rows,
    resolve_location_ids,
    with_fact_types,
)
from tillfeed.schemas import CELL_KEY, UNKNOWN_PRODUCT

_MEASURES = ("trans_qty", "total_sales")


def aggregate_weekly_sales(facts: DataFrame) -> DataFrame:
    """Sum facts by location, product and week, excluding those without a location."""
    return (
        _normalize_fact_keys(facts)
        .groupBy(*CELL_KEY)
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )


def aggregate_restated_sales(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Sum staged rows by ``CELL_KEY``, using only the most recently loaded file for each key."""
    file_totals = (
        _normalize_fact_keys(
            select_fact_rows(with_fact_types(resolve_location_ids(staged, locations)))
        )
        .groupBy(*CELL_KEY, "file_id")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            *(F.sum(name).alias(name) for name in _MEASURES),
        )
    )
    latest = F.max(F.struct("loaded_at", "file_id", *_MEASURES)).alias("latest")
    return file_totals.groupBy(*CELL_KEY).agg(latest).select(*CELL_KEY, "latest.*")


def with_upsert_action(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``action``, which marks each incoming row as ``inserted`` or ``replaced``.

    Existing weeks before the earliest incoming week are not read.
    """
    min_date = incoming.agg(F.min("trans_date")).scalar()
    recent_rows = existing.filter(F.col("trans_date") >= min_date)
    existing_keys = recent_rows.select(*CELL_KEY, F.lit("replaced").alias("action"))
    return incoming.join(existing_keys, CELL_KEY, "left").fillna({"action": "inserted"})


def _normalize_fact_keys(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("loc_id").isNotNull()).fillna(
        {"prod_id": UNKNOWN_PRODUCT}
    )
