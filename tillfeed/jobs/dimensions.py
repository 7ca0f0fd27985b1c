"""Jobs that maintain the location and product dimensions."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.operators.alerts import dimension_digests, list_new_dimension_items
from tillfeed.operators.places import CITY_KEY
from tillfeed.operators.products import find_new_products
from tillfeed.operators.stores import (
    STORE_COLUMNS,
    Geography,
    find_new_stores,
    flatten_locations,
    count_store_mentions,
    list_stores_per_file,
)
from tillfeed.parallel import run_concurrently
from tillfeed.plans import dimensions
from tillfeed.schemas import DIM_BRAND, DIM_PRODUCT, FEED_LINES, FILE_KEY
from tillfeed.scratch import materialize
from tillfeed.settings import Settings
from tillfeed.sinks.lake import Batch, Lake
from tillfeed.sinks.star import StarSchema
from tillfeed.sinks.tables import DIMENSION_ALERT_ITEMS, DIMENSION_DIGESTS
from tillfeed.sources.inputs import InputReader


def known_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the location dimension with its city, state and county names."""
    return flatten_locations(Geography.read(InputReader(spark, data_dir).read)).drop(
        "loc_type"
    )


def list_file_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stores in each file and flag the new ones, for reviewing a delivery."""
    inputs = InputReader(spark, data_dir)
    store_counts_df = count_store_mentions(inputs.read(FEED_LINES), inputs.settings())
    return list_stores_per_file(store_counts_df, Geography.read(inputs.read))


def detect_new_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores missing from the location dimension, matching only on the columns a file has."""
    inputs = InputReader(spark, data_dir)
    return _load_new_stores(inputs, inputs.settings()).select(
        *STORE_COLUMNS, "n_lines", "first_file_id"
    )


def upsert_states_counties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up every state and county in the feeds, inserting the missing ones."""
    inputs = InputReader(spark, data_dir)
    star = StarSchema(Lake(spark, out_dir), inputs.read)

    def upsert_areas(batch: Batch, area_type: str) -> DataFrame:
        known_id = F.col(f"known_{area_type}_id")
        return dimensions.extend_area_dimension(
            batch, star, inputs.read(FEED_LINES), area_type
        ).select(
            F.lit(area_type).alias("kind"),
            F.col(area_type).alias("name"),
            known_id.alias("known_id"),
            known_id.isNull().alias("added"),
            F.col(f"{area_type}_id").alias("area_id"),
        )

    with star.lake.next_batch("areas") as batch:
        states_df, counties_df = run_concurrently(
            spark,
            lambda: upsert_areas(batch, "state"),
            lambda: upsert_areas(batch, "county"),
        )
    return states_df.unionByName(counties_df)


def upsert_cities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up every city and postal code pair in the feeds, inserting the missing ones."""
    inputs = InputReader(spark, data_dir)
    star = StarSchema(Lake(spark, out_dir), inputs.read)
    with star.lake.next_batch("cities") as batch:
        city_keys_df = materialize(inputs.read(FEED_LINES).select(*CITY_KEY).distinct())
        cities_df = dimensions.extend_city_dimension(batch, star, city_keys_df)
    column_renames = {"city": "city_name", "known_city_id": "known_id"}
    return cities_df.fillna({"postal_code": ""}).withColumnsRenamed(column_renames)


def insert_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert each new store as a location, creating its city, county and state as needed.

    Returns the inserted locations. A ``known_*`` ID is null if that city, county or state is new.
    """
    inputs = InputReader(spark, data_dir)
    star = StarSchema(Lake(spark, out_dir), inputs.read)
    store_counts_df = count_store_mentions(inputs.read(FEED_LINES), inputs.settings())
    with star.lake.next_batch("locations") as batch:
        return dimensions.extend_location_dimension(batch, star, store_counts_df).drop(
            *FILE_KEY
        )


def detect_new_products(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Find competitor barcodes in panel files that are missing from the product dimension."""
    inputs = InputReader(spark, data_dir)
    new_products_df = _load_new_products(inputs, inputs.settings(**options))
    return new_products_df.select("upc", "file_id", "line_no", "vendor", "brand_id")


def insert_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Insert new competitor products, with attributes parsed from their descriptions."""
    inputs = InputReader(spark, data_dir)
    star = StarSchema(Lake(spark, out_dir), inputs.read)
    settings = inputs.settings(**options)
    with star.lake.next_batch("products") as batch:
        return dimensions.extend_product_dimension(
            batch, star, inputs.read(FEED_LINES), settings
        )


def dimension_alert_digests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Write one alert digest of new stores and one of new products for each vendor.

    The underlying alert items are written first, one row per item.
    """
    inputs = InputReader(spark, data_dir)
    settings = inputs.settings(**options)
    with Lake(spark, out_dir).next_batch("digests") as batch:
        items_df = list_new_dimension_items(
            _load_new_stores(inputs, settings), _load_new_products(inputs, settings)
        )
        digests_df = dimension_digests(batch.append(DIMENSION_ALERT_ITEMS, items_df))
        return batch.append(DIMENSION_DIGESTS, digests_df)


def _load_new_stores(inputs: InputReader, settings: Settings) -> DataFrame:
    return find_new_stores(
        inputs.read(FEED_LINES), Geography.read(inputs.read), settings
    )


def _load_new_products(inputs: InputReader, settings: Settings) -> DataFrame:
    return find_new_products(
        *map(inputs.read, (FEED_LINES, DIM_PRODUCT, DIM_BRAND)), settings
    )
