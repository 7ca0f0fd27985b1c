"""Build the state, county, city and location dimension rows for new stores.

``area`` is ``"state"`` or ``"county"``: it names both a feed column and a dimension.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.text import name_join_key, non_empty, stripped, zip_digits
from tillfeed.operators.joins import (
    join_aggregate,
    join_null_safe,
    hint_shuffle_join,
    expand_wildcards,
)
from tillfeed.operators.keys import with_surrogate_ids
from tillfeed.operators.stores import STORE_COLUMNS, Geography
from tillfeed.schemas import STORE_TYPE
from tillfeed.scratch import materialize

CITY_KEY = ["city", "postal_code"]

ColumnCleaner = Callable[[str], Column]


def build_area_lookup(
    dimension_df: DataFrame, area: str, clean: ColumnCleaner = stripped
) -> DataFrame:
    """Return the ids of an area dimension, keyed by cleaned, upper-cased name."""
    return dimension_df.select(F.upper(clean(f"{area}_name")).alias(area), f"{area}_id")


def build_city_lookup(
    cities_df: DataFrame, clean: ColumnCleaner = stripped
) -> DataFrame:
    """Return city ids keyed by name and postal code, and also by name with a null postal code."""
    keyed_df = cities_df.select(
        F.upper(clean("city_name")).alias("city"),
        clean("postal_code").alias("postal_code"),
        "city_id",
    )
    return expand_wildcards(keyed_df.filter(F.col("city").isNotNull()), ["postal_code"])


def lowest_ids(keys: DataFrame) -> DataFrame:
    """Keep the lowest id per key of a ``build_area_lookup`` or ``build_city_lookup`` result."""
    *key_columns, id_column = keys.columns
    return keys.groupBy(*key_columns).agg(F.min(id_column).alias(id_column))


def look_up_areas(df: DataFrame, dimension_df: DataFrame, area: str) -> DataFrame:
    """Return each distinct, non-blank area name with its existing or newly generated id.

    ``known_state_id`` or ``known_county_id`` holds the existing id, and is null for new names.
    """
    id_column = f"{area}_id"
    known_id_column = f"known_{area}_id"
    existing_df = lowest_ids(build_area_lookup(dimension_df, area)).withColumnRenamed(
        id_column, known_id_column
    )
    names_df = (
        df.select(name_join_key(area).alias(area))
        .distinct()
        .dropna()
        .join(existing_df, area, "left")
    )
    numbered_df = with_surrogate_ids(names_df, [area], dimension_df, id_column)
    return numbered_df.withColumn(id_column, F.coalesce(known_id_column, id_column))


def look_up_cities(df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Return each distinct non-blank city and postal code with its id, like ``look_up_areas``.

    An existing name with a new postal code is a new city. A new name without a postal code reuses
    that name's lowest new id if it also appears with postal codes; ``added`` is false in that case.
    """
    city_name = name_join_key("city")
    postal_code = non_empty(zip_digits("postal_code"))
    city_keys_df = (
        df.select(city_name, postal_code)
        .toDF(*CITY_KEY)
        .distinct()
        .dropna(subset="city")
    )
    existing_df = lowest_ids(build_city_lookup(cities_df)).withColumnRenamed(
        "city_id", "known_city_id"
    )
    numbered_df = with_surrogate_ids(city_keys_df, CITY_KEY, cities_df, "city_id")
    min_id_by_name_df = (
        numbered_df.dropna().groupBy("city").agg(F.min("city_id").alias("namesake_id"))
    )
    reused_id = F.coalesce(
        "known_city_id", F.when(F.col("postal_code").isNull(), F.col("namesake_id"))
    )
    return (
        join_null_safe(numbered_df, hint_shuffle_join(existing_df), CITY_KEY, "left")
        .transform(join_aggregate, min_id_by_name_df, ["city"], "left")
        .withColumns(
            {"city_id": F.coalesce(reused_id, "city_id"), "added": reused_id.isNull()}
        )
        .drop("namesake_id")
    )


def build_new_areas(resolved_df: DataFrame, area: str) -> DataFrame:
    """Build the dimension rows for newly generated area ids."""
    new_df = resolved_df.filter(
        F.col(area).isNotNull() & F.col(f"known_{area}_id").isNull()
    )
    return new_df.select(f"{area}_id", F.col(area).alias(f"{area}_name")).distinct()


def build_new_cities(resolved_df: DataFrame) -> DataFrame:
    """Build the dimension rows for newly generated city ids."""
    new_df = resolved_df.filter(
        F.col("city").isNotNull() & F.col("known_city_id").isNull()
    )
    return new_df.groupBy("city_id", F.col("city").alias("city_name")).agg(
        F.max("postal_code").alias("postal_code")
    )


def build_new_locations(new_stores_df: DataFrame, geography: Geography) -> DataFrame:
    """Build one location per new store, with a surrogate id and its city, state and county ids.

    The dimension cannot distinguish an empty cell from a missing column, so stores that differ only
    in that respect are deduplicated here.
    """
    first_seen = F.min(F.struct("first_file_id", "vendor"))
    stores_df = materialize(
        new_stores_df.groupBy(
            *(non_empty(name).alias(name) for name in STORE_COLUMNS)
        ).agg(
            F.min(non_empty("spelling")).alias("spelling"),
            first_seen.first_file_id.alias("file_id"),
            first_seen.vendor.alias("vendor"),
        )
    )
    locations_df = with_surrogate_ids(
        stores_df, STORE_COLUMNS, geography.locations, "loc_id"
    )
    return (
        join_null_safe(
            locations_df, look_up_cities(stores_df, geography.cities), CITY_KEY, "left"
        )
        .join(look_up_areas(stores_df, geography.states, "state"), "state", "left")
        .join(look_up_areas(stores_df, geography.counties, "county"), "county", "left")
        .withColumns({"loc_type": F.lit(STORE_TYPE), "store_code": F.col("spelling")})
        .withColumnRenamed("store", "loc_name")
        .drop("spelling", "added")
    )
