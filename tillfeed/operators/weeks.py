"""Find the new weeks in wide files. These files overlap, and a week must not be loaded twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.constants import typed_literal
from tillfeed.functions.dates import nearest_saturday
from tillfeed.functions.text import non_blank
from tillfeed.operators.conform import parse_measures, with_sold_at
from tillfeed.operators.fact_dates import get_chain_dates
from tillfeed.operators.joins import join_aggregate
from tillfeed.operators.layouts import is_wide
from tillfeed.schemas import FILE_KEY
from tillfeed.scratch import materialize
from tillfeed.settings import FeedSpec, Settings

LOAD = "load"
ALREADY_LOADED = "already_loaded"
REPEAT_IN_BATCH = "repeat_in_batch"

_CLAIM_KEY = ["owner", "week_ending"]
_LABEL_KEY = [*FILE_KEY, "trans_date"]


def get_loaded_weeks(
    facts: DataFrame,
    locations: DataFrame,
    settings: Settings,
    n_latest: int | None,
    min_epoch_day: int | None = None,
) -> DataFrame:
    """Return the ``n_latest`` most recent fact dates of each vendor's chain, or all if ``None``.

    The newest date has ``recency`` 1. Dates before ``min_epoch_day`` (days since 1970) are excluded.
    """
    vendors_by_chain: dict[str, list[str]] = {}
    for feed in settings.feeds:
        if feed.chain is not None:
            vendors_by_chain.setdefault(feed.chain.upper(), []).append(feed.vendor)
    chain = F.col("chain")
    stores = locations.select("loc_id", F.upper("loc_name").alias("chain"))
    weeks = get_chain_dates(
        facts,
        stores.filter(chain.isin(list(vendors_by_chain))),
        n_latest,
        min_epoch_day,
    )
    vendor = F.explode(
        typed_literal(vendors_by_chain, "map<string,array<string>>")[chain]
    )
    return weeks.select(vendor.alias("vendor"), "chain", "trans_date", "recency")


def get_blocking_weeks(
    profiles: DataFrame, facts: DataFrame, locations: DataFrame, settings: Settings
) -> DataFrame:
    """Return the recently loaded weeks that could block a wide file in the stored ``profiles``.

    A week's recency within its chain depends only on later dates, so facts before the files'
    earliest week are not read. No facts are read if there are no wide files.
    """
    wide_files = profiles.filter(is_wide(settings))
    vendors, min_epoch_day = wide_files.agg(
        F.collect_set("vendor"), F.unix_date(F.min("week_ending"))
    ).first()
    return get_loaded_weeks(
        facts, locations, settings.only(vendors), settings.recent_weeks, min_epoch_day
    )


def get_occupied_weeks(loaded_weeks: DataFrame, *claimed_weeks: DataFrame) -> DataFrame:
    """Return ``(vendor, week_ending)`` for loaded weeks and weeks claimed by earlier batches."""
    occupied_weeks = loaded_weeks.select(
        "vendor", F.col("trans_date").alias("week_ending")
    )
    for claims in claimed_weeks:
        occupied_weeks = occupied_weeks.unionByName(
            claims.select("vendor", "week_ending")
        )
    return occupied_weeks


def decide_week_loads(
    profiles: DataFrame, occupied_weeks: DataFrame, settings: Settings
) -> DataFrame:
    """Give each wide file a ``decision``: only the first file per chain and unoccupied week loads."""
    wide_files = profiles.filter(is_wide(settings)).withColumn(
        "owner", _week_owner(settings)
    )
    first_files = _first_file_per_week(wide_files, occupied_weeks, settings)
    decision = (
        F.when(F.col("winner").isNull(), ALREADY_LOADED)
        .when(F.col("winner") == F.struct(*FILE_KEY), LOAD)
        .otherwise(REPEAT_IN_BATCH)
    )
    return join_aggregate(wide_files, first_files, _CLAIM_KEY, "left").select(
        *FILE_KEY,
        "week_ending",
        F.col("n_kept").alias("n_lines"),
        decision.alias("decision"),
    )


def backfill_weeks(
    lines: DataFrame, occupied_weeks: DataFrame, settings: Settings
) -> DataFrame:
    """Return the lines for each unoccupied week, from the first wide file that contains it."""
    wide_lines = lines.filter(is_wide(settings) & settings.chain().isNotNull())
    date_labels = with_sold_at(wide_lines.select(*_LABEL_KEY).distinct(), settings)
    date_labels = materialize(date_labels.filter(non_blank("trans_date").isNotNull()))
    candidates = (
        date_labels.join(
            date_labels.filter(F.col("sold_at").isNull()), FILE_KEY, "left_anti"
        )
        .withColumn("week_ending", nearest_saturday(F.col("sold_at")))
        .withColumn("owner", _week_owner(settings))
    )
    selected_weeks = (
        join_aggregate(
            candidates,
            _first_file_per_week(candidates, occupied_weeks, settings),
            _CLAIM_KEY,
        )
        .filter(F.col("file_id") == F.col("winner.file_id"))
        .select(*_LABEL_KEY, "week_ending")
    )
    backfill_lines = parse_measures(
        join_aggregate(wide_lines, selected_weeks, _LABEL_KEY)
    )
    return backfill_lines.withColumns(
        {name: non_blank(name) for name in ("store_code", "product_upc")}
    )


def _first_file_per_week(
    candidates: DataFrame, occupied_weeks: DataFrame, settings: Settings
) -> DataFrame:
    """Return the first file, as ``winner``, for each owner and unoccupied week."""
    return (
        candidates.groupBy(*_CLAIM_KEY)
        .agg(F.min(F.struct(*FILE_KEY)).alias("winner"))
        .join(
            occupied_weeks.withColumn("owner", _week_owner(settings)),
            _CLAIM_KEY,
            "left_anti",
        )
    )


def _week_owner(settings: Settings) -> Column:
    """Return the key that weeks are deduplicated by: the chain, or the vendor if it has none."""

    def get_owner_key(feed: FeedSpec) -> str:
        return (
            f"vendor {feed.vendor}"
            if feed.chain is None
            else f"chain {feed.chain.upper()}"
        )

    return settings.per_vendor(get_owner_key, "string")
