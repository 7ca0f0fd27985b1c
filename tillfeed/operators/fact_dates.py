"""Find each chain's latest fact dates without scanning the full history.

Progressively wider date ranges are queried, newest first. Each range filter is pushed down to the
scan so that files outside it are skipped, and the search stops once every chain has enough dates.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.functions.constants import typed_literal
from tillfeed.parallel import run_concurrently
from tillfeed.sources.footers import read_row_group_max_dates

# The first range allows for this many weeks without facts. After ``_MAX_BOUNDED_RANGES`` ranges,
# a final one covers all remaining history.
_LOOKBACK_MARGIN_WEEKS = 3
_RANGE_GROWTH_FACTOR = 4
_MAX_BOUNDED_RANGES = 3


def get_chain_dates(
    facts: DataFrame,
    stores: DataFrame,
    max_dates: int | None,
    first_day: int | None = None,
) -> DataFrame:
    """Return the latest fact dates of each ``chain`` in ``stores``, ranked by ``recency`` from 1.

    At most ``max_dates`` dates per chain are returned and collected to the driver. If it is None,
    all dates are returned. Facts before ``first_day`` (days since the Unix epoch) are not read.
    """
    if first_day is not None:
        facts = facts.filter(F.col("trans_date") >= _epoch_day_to_date(first_day))
    if max_dates is None:
        return _rank_dates(facts, stores)
    days_by_chain = typed_literal(
        _collect_latest_days(facts, stores, max_dates, first_day),
        "map<string,array<int>>",
    )
    return (
        facts.sparkSession.range(1, numPartitions=1)
        .select(F.explode(days_by_chain).alias("chain", "days"))
        .select("chain", F.posexplode("days").alias("place", "day"))
        .select("chain", F.date_from_unix_date("day"), F.col("place") + 1)
        .toDF("chain", "trans_date", "recency")
    )


def _collect_latest_days(
    facts: DataFrame, stores: DataFrame, max_dates: int, first_day: int | None
) -> dict[str, list[int]]:
    """Collect each chain's latest dates as epoch days, newest first.

    Each scan is limited to the ``loc_id`` range of the chains that still need dates, so files that
    cannot contain their locations are skipped.
    """
    id_ranges_df = stores.groupBy("chain").agg(
        F.array(F.min("loc_id"), F.max("loc_id"))
    )
    id_ranges, start_day = run_concurrently(
        facts.sparkSession, id_ranges_df.collect, lambda: _estimate_latest_day(facts)
    )
    days_by_chain: dict[str, list[int]] = {chain: [] for chain, _ in id_ranges}
    for date_filter in _iter_date_range_filters(
        start_day, max_dates + _LOOKBACK_MARGIN_WEEKS, first_day
    ):
        pending = {
            chain: id_range
            for chain, id_range in id_ranges
            if len(days_by_chain[chain]) < max_dates
        }
        if not pending:
            break
        min_ids, max_ids = zip(*pending.values())
        facts_in_range = facts.filter(
            date_filter & F.col("loc_id").between(min(min_ids), max(max_ids))
        )
        ranked_dates = _rank_dates(
            facts_in_range, stores.filter(F.col("chain").isin(list(pending)))
        )
        latest_days = ranked_dates.filter(F.col("recency") <= max_dates).select(
            "chain", F.unix_date("trans_date")
        )
        for chain, day in sorted(latest_days.collect(), reverse=True):
            days_by_chain[chain].append(day)
    return {chain: days[:max_dates] for chain, days in days_by_chain.items()}


def _rank_dates(facts: DataFrame, stores: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("chain").orderBy(F.desc("trans_date"))
    return (
        facts.select("loc_id", "trans_date")
        .distinct()
        .join(stores, "loc_id")
        .select("chain", "trans_date")
        .distinct()
        .withColumn("recency", F.row_number().over(recency_window))
    )


def _estimate_latest_day(facts: DataFrame) -> int:
    """Estimate the latest fact date, as an epoch day, from row group statistics.

    This only sets where the search starts and does not affect results. Future dates are ignored as
    data errors.
    """
    past_dates = read_row_group_max_dates(facts, "trans_date").filter(
        F.col("trans_date") <= F.current_date()
    )
    return past_dates.agg(
        F.unix_date(F.coalesce(F.max("trans_date"), F.current_date()))
    ).first()[0]


def _iter_date_range_filters(
    day: int, weeks: int, first_day: int | None
) -> Iterator[Column]:
    """Yield disjoint filters covering all dates from ``first_day``, going back from around ``day``."""
    remaining_filter = F.lit(True)
    for i in range(_MAX_BOUNDED_RANGES):
        day -= 7 * weeks * _RANGE_GROWTH_FACTOR**i
        if first_day is not None and day <= first_day:
            break
        yield remaining_filter & (F.col("trans_date") >= _epoch_day_to_date(day))
        remaining_filter = F.col("trans_date") < _epoch_day_to_date(day)
    yield remaining_filter


def _epoch_day_to_date(day: int) -> Column:
    return F.date_from_unix_date(F.lit(day))
