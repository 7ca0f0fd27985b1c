"""Insert-only dimension loads. Parent rows are always inserted before their children.

Each step persists its assigned ids first, so a restart inserts exactly the same rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillfeed.operators import places
from tillfeed.operators.products import build_product_rows, find_new_products
from tillfeed.operators.stores import (
    GEOGRAPHY_TABLES,
    Geography,
    deduplicate_stores,
    find_unknown_stores,
)
from tillfeed.parallel import run_concurrently
from tillfeed.schemas import (
    DIM_BRAND,
    DIM_CITY,
    DIM_COUNTY,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_STATE,
)
from tillfeed.settings import Settings
from tillfeed.sinks.lake import Batch, Rows
from tillfeed.sinks.star import StarSchema
from tillfeed.sinks.tables import (
    AREA_LOOKUPS,
    CITY_LOOKUPS,
    NEW_PRODUCT_ALERTS,
    NEW_STORE_ALERTS,
)

AREA_TABLES = {"state": DIM_STATE, "county": DIM_COUNTY}


def extend_area_dimension(
    batch: Batch, star: StarSchema, df: DataFrame, area: str
) -> DataFrame:
    """Look up the states or counties in ``df`` and insert the missing ones."""
    table = AREA_TABLES[area]
    area_ids = batch.append(
        AREA_LOOKUPS[area], places.look_up_areas(df, star.read(table), area)
    )
    star.grow(batch, table, places.build_new_areas(area_ids, area))
    return area_ids


def extend_city_dimension(batch: Batch, star: StarSchema, df: DataFrame) -> DataFrame:
    """Look up the cities and postal codes in ``df`` and insert the missing ones."""
    city_ids = batch.append(
        CITY_LOOKUPS, places.look_up_cities(df, star.read(DIM_CITY))
    )
    star.grow(batch, DIM_CITY, places.build_new_cities(city_ids))
    return city_ids


def extend_location_dimension(
    batch: Batch, star: StarSchema, mentions: DataFrame
) -> DataFrame:
    """Insert and return the unknown stores from ``count_store_mentions``, adding their geography."""

    def build_locations() -> DataFrame:
        geography = Geography.read(star.read)
        return places.build_new_locations(
            find_unknown_stores(deduplicate_stores(mentions), geography), geography
        )

    return add_locations(batch, star, build_locations)


def add_locations(batch: Batch, star: StarSchema, locations: Rows) -> DataFrame:
    """Record new locations with their source files, then insert them and their parent rows."""
    new_locations, *_ = run_concurrently(
        batch.spark,
        partial(batch.append, NEW_STORE_ALERTS, locations),
        *(partial(star.adopt, batch, table) for table in GEOGRAPHY_TABLES),
    )
    if batch.total(NEW_STORE_ALERTS):
        parent_rows = {
            table: places.build_new_areas(new_locations, area)
            for area, table in AREA_TABLES.items()
        }
        parent_rows[DIM_CITY] = places.build_new_cities(new_locations)
        run_concurrently(
            batch.spark,
            *(partial(star.grow, batch, *item) for item in parent_rows.items()),
        )
        star.grow(batch, DIM_LOCATION, new_locations)
    return new_locations


def extend_product_dimension(
    batch: Batch, star: StarSchema, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Insert and return the new competitor products found in syndicated lines."""
    products = star.read(DIM_PRODUCT)
    new_products = find_new_products(lines, products, star.read(DIM_BRAND), settings)
    inserted = add_products(batch, star, build_product_rows(new_products, products))
    return inserted.select(*DIM_PRODUCT.columns)


def add_products(batch: Batch, star: StarSchema, products: Rows) -> DataFrame:
    """Record new products with their source files, then insert them."""
    new_products, _ = run_concurrently(
        batch.spark,
        partial(batch.append, NEW_PRODUCT_ALERTS, products),
        partial(star.adopt, batch, DIM_PRODUCT),
    )
    if batch.total(NEW_PRODUCT_ALERTS):
        star.grow(batch, DIM_PRODUCT, new_products)
    return new_products
