"""Find stores that appear in feeds but are missing from the location dimension."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.text import (
    non_empty,
    or_empty,
    stripped,
    normalize_name,
    zip_digits,
)
from tillfeed.operators.joins import (
    non_null_mask,
    join_null_safe,
    hint_shuffle_join,
    expand_wildcards,
)
from tillfeed.schemas import (
    DIM_CITY,
    DIM_COUNTY,
    DIM_LOCATION,
    DIM_STATE,
    FILE_KEY,
    PLACE_COLUMNS,
    Table,
)
from tillfeed.scratch import materialize
from tillfeed.settings import Settings

STORE_COLUMNS = ("store", "store_code", *PLACE_COLUMNS)
GEOGRAPHY_TABLES = (DIM_LOCATION, DIM_CITY, DIM_STATE, DIM_COUNTY)


@dataclass(frozen=True)
class Geography:
    """The location dimension and the city, state and county dimensions it references."""

    locations: DataFrame
    cities: DataFrame
    states: DataFrame
    counties: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[Table], DataFrame]) -> Geography:
        return cls(*map(read_table, GEOGRAPHY_TABLES))


def flatten_locations(geography: Geography) -> DataFrame:
    """Denormalize locations with upper-cased place names; an orphaned foreign key yields nulls."""
    return (
        geography.locations.join(geography.cities, "city_id", "left")
        .join(geography.states, "state_id", "left")
        .join(geography.counties, "county_id", "left")
        .select(
            "loc_id",
            "loc_type",
            F.upper("loc_name").alias("loc_name"),
            "store_code",
            F.upper("address").alias("address"),
            *(
                F.upper(f"{area}_name").alias(area)
                for area in ("city", "state", "county")
            ),
            "postal_code",
        )
    )


def count_store_mentions(lines: DataFrame, settings: Settings) -> DataFrame:
    """Count lines per file, normalized store and original ``spelling`` of the store code.

    Postal codes are stored in the city dimension, so one without a city is set to null.
    """
    normalized_columns = {
        "store": normalize_name(settings.chain()),
        **{name: normalize_name(name) for name in STORE_COLUMNS[1:]},
        "postal_code": F.when(
            stripped("city") != "", non_empty(zip_digits("postal_code"))
        ),
        "spelling": stripped("store_code"),
    }
    return (
        lines.groupBy(*FILE_KEY, *STORE_COLUMNS[1:])
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("line_no"))
        .withColumns(normalized_columns)
    )


def deduplicate_stores(mentions: DataFrame) -> DataFrame:
    """Return one row per non-blank store, with the file and vendor of its first occurrence."""
    first_occurrence = F.min(F.struct("file_id", "line_no", "vendor"))
    return (
        mentions.groupBy(*STORE_COLUMNS)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            first_occurrence.file_id.alias("first_file_id"),
            first_occurrence.vendor.alias("vendor"),
            F.min("spelling").alias("spelling"),
            F.max(_has_store_data()).alias("is_named"),
        )
        .filter("is_named")
        .drop("is_named")
    )


def list_stores_per_file(mentions: DataFrame, geography: Geography) -> DataFrame:
    """Return each file's distinct non-blank stores, with ``is_new`` set if not in the dimension."""
    file_stores = materialize(
        mentions.groupBy(*FILE_KEY, *STORE_COLUMNS).agg(
            F.sum("n_lines").alias("n_lines")
        )
    ).filter(_has_store_data())
    unknown_stores = find_unknown_stores(
        file_stores.select(*STORE_COLUMNS).distinct(), geography
    )
    new_stores = materialize(unknown_stores).withColumn("is_new", F.lit(True))
    return join_null_safe(file_stores, new_stores, STORE_COLUMNS, "left").fillna(
        {"is_new": False}
    )


def find_unknown_stores(stores: DataFrame, geography: Geography) -> DataFrame:
    """Return the stores that match no location on all the columns their file provides.

    A missing column (null) is a wildcard, while an empty cell matches only an empty value.
    Locations get one join key for each combination of non-null columns in ``stores``.
    """
    stores = materialize(stores)
    normalized_locations = (
        flatten_locations(geography)
        .withColumnRenamed("loc_name", "store")
        .select(*(or_empty(normalize_name(name)).alias(name) for name in STORE_COLUMNS))
    )
    known_keys = expand_wildcards(
        normalized_locations, STORE_COLUMNS, collect_non_null_masks(stores)
    ).distinct()
    return join_null_safe(
        stores, hint_shuffle_join(known_keys), STORE_COLUMNS, "left_anti"
    )


def collect_non_null_masks(stores: DataFrame) -> list[int]:
    """Collect the distinct ``non_null_mask`` values of the store columns. There are at most 128."""
    return [
        row[0]
        for row in stores.select(non_null_mask(STORE_COLUMNS)).distinct().collect()
    ]


def find_new_stores(
    lines: DataFrame, geography: Geography, settings: Settings
) -> DataFrame:
    """Return the distinct stores in feed lines that are not yet in the location dimension."""
    return find_unknown_stores(
        deduplicate_stores(count_store_mentions(lines, settings)), geography
    )


def _has_store_data() -> Column:
    return F.concat_ws("", *STORE_COLUMNS) != ""
