"""Resolve staged sales to the dimension keys of the star schema.

A *site* is a distinct combination of a sale's raw location columns. There are far fewer sites than
sales, so all lookups run on the sites and the result is joined back to the sales once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.measures import as_money, as_quantity
from tillfeed.functions.text import trimmed_key
from tillfeed.operators.joins import (
    join_aggregate,
    join_null_safe,
    resolve_distinct,
    hint_shuffle_join,
    expand_wildcards,
)
from tillfeed.operators.places import build_area_lookup, build_city_lookup, lowest_ids
from tillfeed.operators.stores import Geography
from tillfeed.schemas import PLACE_COLUMNS, STORE_TYPE

LOCATION_KEY = ("store_code", "store", "store_name", "address")
SITE_KEY = ("store_code", "store", "store_name", *PLACE_COLUMNS)


def build_audit_rows(staged: DataFrame, geography: Geography) -> DataFrame:
    """Return one row per sale and matching location, with a null location if none matches.

    When several places share a name, the lowest id is used.
    """

    def resolve_sites(sites: DataFrame) -> DataFrame:
        matched_sites = match_locations(sites, geography.locations)
        return _with_place_ids(matched_sites, geography, lowest_ids).withColumn(
            "keys_used", _keys_used()
        )

    return with_fact_types(resolve_distinct(staged, SITE_KEY, resolve_sites))


def build_audit_rows_by_geography(
    staged: DataFrame, geography: Geography, products: DataFrame
) -> DataFrame:
    """Like ``build_audit_rows``, for feeds that have no chain and are not yet matched to products.

    Stores are matched on their code and any available place columns, and products on their exact
    barcode. Each combination of matches produces a row.
    """
    optional_keys = {
        "_city_id": F.col("city_id"),
        "_state_id": F.col("state_id"),
        "_county_id": F.col("county_id"),
        "_address": trimmed_key("address"),
    }
    join_keys = {"_code": F.col("store_code"), **optional_keys}
    stores = geography.locations.select("loc_id", *_alias_columns(join_keys))

    def resolve_sites(sites: DataFrame) -> DataFrame:
        sites_with_ids = _with_place_ids(sites, geography, lambda lookup: lookup)
        index = _index(
            expand_wildcards(stores, list(optional_keys)), geography.locations
        )
        return _join_location_index(sites_with_ids, join_keys, index).withColumn(
            "keys_used", _keys_used()
        )

    product_lookup = products.select(F.col("upc").alias("product_upc"), "prod_id")
    resolved = resolve_distinct(staged.drop("prod_id"), SITE_KEY, resolve_sites)
    return with_fact_types(resolved.join(product_lookup, "product_upc", "left"))


def resolve_location_ids(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Add only ``loc_id``, producing one row per matching location."""
    return resolve_distinct(
        staged, LOCATION_KEY, lambda sites: match_locations(sites, locations)
    )


def match_locations(sites: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per distinct site and matching ``loc_id``, which is null if none matches.

    Stores match on chain and code, and on address if the site has one. A location of any type also
    matches if its name equals the site's ``store_name``, which is how markets are resolved.
    """
    return _join_location_index(sites, _site_code_keys(), _build_chain_index(locations))


def count_locations(sites: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``n_locations``, each distinct site's ``match_locations`` count, without fanning out."""
    join_keys = [*_site_code_keys(), "_name"]
    counts = hint_shuffle_join(
        _build_chain_index(locations).groupBy(*join_keys).count()
    )
    return (
        join_null_safe(
            _explode_join_keys(sites, _site_code_keys()), counts, join_keys, "left"
        )
        .groupBy(*sites.columns)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_locations"))
    )


def with_fact_types(df: DataFrame) -> DataFrame:
    """Set ``trans_date`` to the week-ending date and cast the measures to decimals."""
    return df.withColumns(
        {
            "trans_date": F.col("week_ending"),
            "trans_qty": as_quantity(F.col("eq_units")),
            "total_sales": as_money(F.col("sales")),
        }
    )


def select_fact_rows(audit: DataFrame) -> DataFrame:
    """Return audit rows with a date and a location or product, including the unknown product."""
    has_key = F.col("loc_id").isNotNull() | F.col("prod_id").isNotNull()
    return audit.filter(F.col("trans_date").isNotNull() & has_key)


def _code_keys(chain: Column) -> dict[str, Column]:
    code = F.when(chain.isNotNull(), F.col("store_code"))
    return {"_code": code, "_chain": chain, "_address": trimmed_key("address")}


def _site_code_keys() -> dict[str, Column]:
    """Build a site's code keys. One named after its chain matches by name only, to avoid duplicates."""
    return _code_keys(F.nullif(trimmed_key("store"), trimmed_key("store_name")))


def _build_chain_index(locations: DataFrame) -> DataFrame:
    stores = locations.filter(F.col("loc_type") == STORE_TYPE)
    keyed_stores = stores.select(
        "loc_id", *_alias_columns(_code_keys(trimmed_key("loc_name")))
    )
    return _index(expand_wildcards(keyed_stores, ["_address"]), locations)


def _index(by_code: DataFrame, locations: DataFrame) -> DataFrame:
    """Index location ids by their code keys (with a null ``_name``) and separately by name."""
    by_name = locations.select("loc_id", trimmed_key("loc_name").alias("_name"))
    return by_code.unionByName(by_name, allowMissingColumns=True).filter(_has_key())


def _explode_join_keys(sites: DataFrame, code_keys: Mapping[str, Column]) -> DataFrame:
    """Emit each site once per ``_index`` key type, as an OR would force a nested loop join."""
    use_name = F.col("_use_name")
    join_keys = {name: F.when(~use_name, key) for name, key in code_keys.items()}
    join_keys["_name"] = F.when(use_name, trimmed_key("store_name"))
    return sites.withColumn("_use_name", F.explode(F.lit([False, True]))).withColumns(
        join_keys
    )


def _join_location_index(
    sites: DataFrame, code_keys: Mapping[str, Column], index: DataFrame
) -> DataFrame:
    keyed_sites = _explode_join_keys(sites, code_keys).filter(_has_key())
    matches = join_null_safe(
        keyed_sites, hint_shuffle_join(index), [*code_keys, "_name"], "inner"
    )
    distinct_matches = matches.select(*sites.columns, "loc_id").distinct()
    return join_null_safe(sites, distinct_matches, sites.columns, "left")


def _has_key() -> Column:
    return F.coalesce("_code", "_name").isNotNull()


def _with_place_ids(
    sites: DataFrame, geography: Geography, select_ids: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the place ids that ``select_ids`` returns. A mismatched postal code matches no city."""
    join_keys = {f"_{name}": trimmed_key(name) for name in ("city", "state", "county")}
    join_keys["_postal_code"] = F.trim("postal_code")
    cities, states, counties = (
        select_ids(lookup).withColumnsRenamed({key[1:]: key for key in join_keys})
        for lookup in (
            build_city_lookup(geography.cities, F.trim),
            build_area_lookup(geography.states, "state", F.trim),
            build_area_lookup(geography.counties, "county", F.trim),
        )
    )
    return (
        join_null_safe(
            sites.withColumns(join_keys),
            hint_shuffle_join(cities),
            ["_city", "_postal_code"],
            "left",
        )
        .transform(join_aggregate, states, ["_state"], "left")
        .transform(join_aggregate, counties, ["_county"], "left")
        .drop(*join_keys)
    )


def _keys_used() -> Column:
    """List the site attributes that were available for matching, so a sale can be traced later."""
    has_city = F.col("city_id").isNotNull()
    has_zip = F.col("postal_code").isNotNull()
    tag_conditions = {
        "STORE_CODE": F.col("store_code").isNotNull(),
        "CITY+POSTAL": has_city & has_zip,
        "CITY_ONLY": has_city & ~has_zip,
        "STATE": F.col("state_id").isNotNull(),
        "COUNTY": F.col("county_id").isNotNull(),
        "ADDRESS": F.col("address").isNotNull(),
        "STORE_NAME": F.col("store_name").isNotNull(),
    }
    return F.concat_ws(
        " ", *(F.when(condition, tag) for tag, condition in tag_conditions.items())
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
