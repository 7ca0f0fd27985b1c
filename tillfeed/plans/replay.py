"""Backfill files against point-in-time dimensions and facts, as if loaded one at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.operators import conform, point_in_time, weeks
from tillfeed.operators.keys import generated_id_floor, with_sequential_ids
from tillfeed.operators.layouts import is_wide
from tillfeed.operators.matching import require_products
from tillfeed.operators.products import find_new_products, with_attributes
from tillfeed.operators.resolve import with_fact_types
from tillfeed.operators.stores import Geography, count_store_mentions
from tillfeed.parallel import run_concurrently
from tillfeed.plans.dimensions import add_locations, add_products
from tillfeed.plans.staging import as_staged
from tillfeed.schemas import (
    DIM_BRAND,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_POS,
    FILE_KEY,
    UNKNOWN_PRODUCT,
)
from tillfeed.scratch import materialize
from tillfeed.settings import Settings
from tillfeed.sinks import tables
from tillfeed.sinks.lake import Batch
from tillfeed.sinks.star import StarSchema

LOADED = "loaded"


def replay_files(
    batch: Batch, lines: DataFrame, star: StarSchema, settings: Settings
) -> None:
    """Load files not yet replayed, in order. All lines of a file must arrive in the same batch."""
    require_products(star.read(DIM_PRODUCT))
    files = batch.append(
        tables.REPLAYED_FILES, lambda: _register_new_files(batch, lines, settings)
    )
    valid_files = files.filter(F.col("reason").isNull()).drop("reason")
    load_order = valid_files.select(*FILE_KEY, "turn")

    def build_products() -> DataFrame:
        products = star.read(DIM_PRODUCT)
        sequenced_lines = lines.join(load_order, FILE_KEY).withColumn(
            "file_id", F.col("turn")
        )
        candidates = find_new_products(
            sequenced_lines, products, star.read(DIM_BRAND), settings
        )
        candidates = candidates.withColumnRenamed("file_id", "turn").join(
            load_order, ["turn", "vendor"]
        )
        id_floor = batch.spark.range(1).select(
            generated_id_floor(products, "prod_id").alias("prod_id")
        )
        return with_attributes(
            with_sequential_ids(candidates, ["turn", "line_no"], id_floor, "prod_id")
        )

    def build_locations() -> DataFrame:
        mentions = count_store_mentions(lines, settings).join(load_order, FILE_KEY)
        added_locations = point_in_time.find_added_locations(
            mentions, Geography.read(star.read)
        )
        return added_locations.join(load_order, "turn")

    new_products, new_stores, _ = run_concurrently(
        batch.spark,
        lambda: add_products(batch, star, build_products),
        lambda: add_locations(batch, star, build_locations),
        lambda: batch.append(tables.REJECTED_FILES, files.dropna(subset="reason")),
    )

    def build_facts() -> DataFrame:
        valid_lines = conform.assign_week_ending(lines, valid_files, settings)
        sales = conform.conform_measures(valid_lines, settings)
        matched = point_in_time.match_products_as_of(
            sales, _with_since_turn(star.read(DIM_PRODUCT), new_products, load_order)
        )
        locations = _with_since_turn(star.read(DIM_LOCATION), new_stores, load_order)
        resolved = with_fact_types(
            point_in_time.resolve_location_ids_as_of(as_staged(matched), locations)
        )
        candidate_facts = materialize(
            resolved.select("turn", *tables.LOADED_FACTS.columns)
        )
        return candidate_facts.join(
            _find_blocked_files(star, valid_files, candidate_facts, settings),
            "turn",
            "left_anti",
        )

    facts = batch.append(tables.LOADED_FACTS, build_facts)
    batch.append(
        tables.REPLAY_LEDGER, _build_ledger(files, new_products, new_stores, facts)
    )


def _register_new_files(
    batch: Batch, lines: DataFrame, settings: Settings
) -> DataFrame:
    replayed_files = batch.lake.read(tables.REPLAYED_FILES)
    profiles = conform.profile_files(lines, settings).join(
        replayed_files, FILE_KEY, "left_anti"
    )
    validated = profiles.withColumn("reason", conform.content_rejection_reason())
    return with_sequential_ids(validated, FILE_KEY, replayed_files, "turn")


def _with_since_turn(
    dimension: DataFrame, new_rows: DataFrame, load_order: DataFrame
) -> DataFrame:
    """Add ``since``: the ``turn`` that inserted each dimension row, or 0 if it predates this batch."""
    key = dimension.columns[0]
    valid_from = new_rows.join(load_order, FILE_KEY).select(
        key, F.col("turn").alias("since")
    )
    return materialize(dimension.join(valid_from, key, "left").fillna({"since": 0}))


def _find_blocked_files(
    star: StarSchema, files: DataFrame, candidate_facts: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ``turn`` of each wide file whose week was recently loaded for the same chain."""
    existing_facts = star.listed(FACT_POS).unionByName(
        star.lake.read(tables.LOADED_FACTS), True
    )
    chains = star.read(DIM_LOCATION).select(
        "loc_id", F.upper("loc_name").alias("chain")
    )
    chain_weeks = (
        candidate_facts.unionByName(existing_facts.withColumn("turn", F.lit(0)), True)
        .select("loc_id", "turn", F.col("trans_date").alias("week_ending"))
        .distinct()
        .join(chains, "loc_id")
        .drop("loc_id")
        .distinct()
    )
    wide_files = files.filter(is_wide(settings)).withColumn(
        "chain", F.upper(settings.chain())
    )
    return point_in_time.find_blocked_turns(
        wide_files, materialize(chain_weeks), settings.recent_weeks
    )


def _build_ledger(
    files: DataFrame, new_products: DataFrame, new_stores: DataFrame, facts: DataFrame
) -> DataFrame:
    totals = facts.groupBy(*FILE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("loc_id").isNull()).alias("n_unlocated"),
        F.count_if(F.col("prod_id") == UNKNOWN_PRODUCT).alias("n_unknown_product"),
        *(F.sum(name).alias(name) for name in ("trans_qty", "total_sales")),
    )
    status = F.coalesce(
        "reason", F.nvl2("n_rows", F.lit(LOADED), F.lit(weeks.ALREADY_LOADED))
    )
    ledger = files.join(totals, FILE_KEY, "left").withColumn("status", status)
    for name, new_rows in {
        "n_new_products": new_products,
        "n_new_stores": new_stores,
    }.items():
        counts = new_rows.groupBy(*FILE_KEY).agg(F.count("*").alias(name))
        ledger = ledger.join(counts, FILE_KEY, "left")
    return ledger.fillna(0, [name for name in ledger.columns if name.startswith("n_")])
