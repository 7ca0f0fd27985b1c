"""Point-in-time operators that reproduce sequential file processing in a single batch.

Every file has a 1-based sequence number, ``turn``, and every dimension row has ``since``, the turn
that added it (0 for existing rows). Lookups then become joins with a condition on these columns.
Decisions that depend on earlier decisions are resolved by fixed-point iteration. Dependencies only
point backwards, so this takes one iteration more than the longest dependency chain, regardless of
the number of files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.functions.barcodes import EXACT_TIER, MATCH_TIERS
from tillfeed.functions.text import non_blank, non_empty, or_empty, normalize_name
from tillfeed.operators.joins import join_aggregate, join_null_safe, expand_wildcards
from tillfeed.operators.keys import generated_id_floor, with_sequential_ids
from tillfeed.operators.matching import join_barcode_index
from tillfeed.operators.places import build_area_lookup, build_city_lookup, lowest_ids
from tillfeed.operators.resolve import LOCATION_KEY, match_locations
from tillfeed.operators.stores import (
    STORE_COLUMNS,
    Geography,
    collect_non_null_masks,
    find_unknown_stores,
)
from tillfeed.schemas import STORE_TYPE, UNKNOWN_PRODUCT
from tillfeed.scratch import materialize


def find_added_locations(mentions_df: DataFrame, geography: Geography) -> DataFrame:
    """Return the locations to insert, with ids assigned in insertion order.

    ``mentions_df`` is the output of ``count_store_mentions`` with a ``turn`` column. A store is
    skipped if a location from an earlier file matches all of the store's non-null columns.
    """
    first_seen = F.min(F.struct("turn", "line_no")).alias("first")
    spelling = F.min(F.struct("turn", non_empty("spelling").alias("text"))).text.alias(
        "spelling"
    )
    by_store = mentions_df.filter(F.concat_ws("", *STORE_COLUMNS) != "").groupBy(
        *STORE_COLUMNS
    )
    first_mentions_df = by_store.agg(first_seen, spelling).select(
        *STORE_COLUMNS, "spelling", "first.*"
    )
    candidates_df = materialize(find_unknown_stores(first_mentions_df, geography))
    masks = collect_non_null_masks(candidates_df)

    def find_unmatched_candidates(added_df: DataFrame) -> DataFrame:
        locations_df = _to_location_rows(added_df, geography).withColumn(
            "postal_code", F.col("city_code")
        )
        keys_df = locations_df.select(
            *(or_empty(name).alias(name) for name in STORE_COLUMNS), "turn"
        )
        by_key = expand_wildcards(keys_df, STORE_COLUMNS, masks).groupBy(*STORE_COLUMNS)
        first_turns_df = by_key.agg(F.min("turn").alias("since"))
        joined_df = join_null_safe(candidates_df, first_turns_df, STORE_COLUMNS, "left")
        return joined_df.filter("since IS NULL OR since >= turn").drop("since")

    stores_df = _to_location_rows(
        _iterate_to_fixed_point(candidates_df, find_unmatched_candidates), geography
    )
    empty_ids_df = geography.locations.limit(0).select(F.col("loc_id").alias("number"))
    return _with_location_ids(
        with_sequential_ids(stores_df, ["turn", "line_no"], empty_ids_df, "number"),
        geography,
    )


def match_products_as_of(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Match lines like ``match_products``, using the products known as of each line's turn.

    Assumes that product ids increase over time.
    """
    lines_df = lines_df.withColumn("product_upc", non_blank("product_upc"))
    tier = F.col("match_tier")
    better_tiers_window = (
        Window.partitionBy("product_upc")
        .orderBy(tier)
        .rowsBetween(-len(MATCH_TIERS), -1)
    )
    exact_lookup_df = products_df.select(non_blank("upc"), F.lit(EXACT_TIER), "prod_id")
    exact_lookup_df = exact_lookup_df.toDF("product_upc", "match_tier", "exact")
    validity_ranges_df = materialize(
        join_barcode_index(lines_df.select("product_upc").distinct(), products_df)
        .join(
            products_df.select(F.col("prod_id").alias("lowest_prod_id"), "since"),
            "lowest_prod_id",
        )
        .withColumn("until", F.min("since").over(better_tiers_window))
        .join(exact_lookup_df, ["product_upc", "match_tier"], "left")
        .select("product_upc", F.coalesce("exact", "lowest_prod_id"), "since", "until")
        .toDF("barcode", "prod_id", "since", "until")
    )
    join_condition = F.expr(
        "product_upc = barcode AND since <= turn AND (until IS NULL OR turn < until)"
    )
    matched_df = lines_df.join(validity_ranges_df, join_condition, "left").drop(
        "barcode", "since", "until"
    )
    return matched_df.fillna({"prod_id": UNKNOWN_PRODUCT})


def resolve_location_ids_as_of(
    staged_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Resolve ids like ``resolve_location_ids``, using locations known as of each row's turn."""
    matches_df = match_locations(
        staged_df.select(*LOCATION_KEY).distinct(), locations_df
    )
    location_key = F.struct(*LOCATION_KEY)
    lookup_df = matches_df.join(locations_df.select("loc_id", "since"), "loc_id")
    lookup_df = lookup_df.select(location_key.alias("site"), "loc_id", "since")
    join_condition = (location_key == F.col("site")) & (F.col("since") <= F.col("turn"))
    return staged_df.join(materialize(lookup_df), join_condition, "left").drop(
        "site", "since"
    )


def find_blocked_turns(
    claims_df: DataFrame, weeks_df: DataFrame, lookback_weeks: int | None
) -> DataFrame:
    """Return the turns in ``claims_df`` whose week is already loaded for their chain at that turn.

    Only the chain's latest ``lookback_weeks`` loaded weeks are checked, or all of them if ``None``.
    Both tables have ``turn``, ``chain`` and ``week_ending``. ``weeks_df`` lists the weeks that each
    turn would load. The array collected per chain is bounded by the number of calendar weeks.
    """
    week = F.col("week_ending")

    def recompute_blocked_turns(blocked_df: DataFrame) -> DataFrame:
        by_chain_week = weeks_df.join(blocked_df, "turn", "left_anti").groupBy(
            "chain", "week_ending"
        )
        by_chain = by_chain_week.agg(F.min("turn").alias("since")).groupBy("chain")
        calendars_df = by_chain.agg(
            F.collect_list(F.struct("since", week)).alias("calendar")
        )
        loaded_weeks = F.filter(
            "calendar", lambda entry: entry.since < F.col("turn")
        ).week_ending
        n_later_weeks = F.size(
            F.filter(loaded_weeks, lambda loaded_week: loaded_week > week)
        )
        is_recent = (
            F.lit(True) if lookback_weeks is None else n_later_weeks < lookback_weeks
        )
        joined_df = join_aggregate(claims_df, calendars_df, ["chain"])
        return joined_df.filter(
            F.array_contains(loaded_weeks, week) & is_recent
        ).select("turn")

    return _iterate_to_fixed_point(
        claims_df.select("turn").limit(0), recompute_blocked_turns
    )


def _iterate_to_fixed_point(
    current_df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` repeatedly until the result stops changing. Rows must be distinct."""
    while True:
        current_df, previous_df = materialize(step(current_df)), current_df
        if (
            current_df.unionByName(previous_df)
            .groupBy(*current_df.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return current_df


def _to_location_rows(stores_df: DataFrame, geography: Geography) -> DataFrame:
    """Return one row per location to insert, with the ``city_code`` of the city it will reference.

    A store without a postal code falls back to the existing city with the same name, or else to
    the first one added.
    """
    deduplicated_df = stores_df.groupBy(
        "turn", *(non_empty(name).alias(name) for name in STORE_COLUMNS)
    ).agg(F.min("line_no").alias("line_no"), F.min("spelling").alias("spelling"))
    postal_code = F.col("postal_code")
    existing_df = geography.cities.select(
        normalize_name("city_name"),
        F.lit(0),
        F.lit(False),
        "city_id",
        normalize_name(postal_code),
    )
    candidates_df = deduplicated_df.select(
        "city", "turn", postal_code.isNull().alias("lacks_code"), "line_no", postal_code
    )
    candidates_df = candidates_df.union(existing_df)
    default_code = F.min(F.struct(*candidates_df.columns[1:])).postal_code.alias(
        "city_code"
    )
    joined_df = join_aggregate(
        deduplicated_df,
        candidates_df.groupBy("city").agg(default_code),
        ["city"],
        "left",
    )
    return joined_df.withColumn("city_code", F.coalesce(postal_code, "city_code"))


def _with_location_ids(stores_df: DataFrame, geography: Geography) -> DataFrame:
    """Add the columns that ``build_new_locations`` produces.

    The id of a new city, state or county is derived from the sequence number of its first store.
    """

    def with_dimension_id(
        df: DataFrame,
        lookup_df: DataFrame,
        dimension_df: DataFrame,
        candidates_df: DataFrame,
    ) -> DataFrame:
        *lookup_keys, id_column = lookup_df.columns
        known_id_column = f"known_{id_column}"
        candidate_keys = candidates_df.columns[:-1]
        existing_df = lowest_ids(lookup_df).withColumnRenamed(
            id_column, known_id_column
        )
        id_offsets_df = (
            candidates_df.dropna(subset=lookup_keys[0])
            .groupBy(*candidate_keys)
            .agg(F.min("number").alias(id_column))
        )
        joined_df = join_null_safe(
            join_null_safe(df, existing_df, lookup_keys, "left"),
            id_offsets_df,
            candidate_keys,
            "left",
        )
        new_id = F.col(id_column) + generated_id_floor(dimension_df, id_column)
        return joined_df.withColumn(id_column, F.coalesce(known_id_column, new_id))

    city_candidates_df = stores_df.filter("city_code <=> postal_code").select(
        "city", "city_code", "number"
    )
    locations_df = with_dimension_id(
        stores_df,
        build_city_lookup(geography.cities),
        geography.cities,
        city_candidates_df,
    )
    for area, area_df in {
        "state": geography.states,
        "county": geography.counties,
    }.items():
        locations_df = with_dimension_id(
            locations_df,
            build_area_lookup(area_df, area),
            area_df,
            stores_df.select(area, "number"),
        )
    location_columns = {
        "loc_id": F.col("number") + generated_id_floor(geography.locations, "loc_id"),
        "loc_type": F.lit(STORE_TYPE),
        "loc_name": F.col("store"),
        "store_code": F.col("spelling"),
    }
    return locations_df.withColumns(location_columns)
