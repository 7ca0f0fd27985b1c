"""Input table schemas. Output tables are defined in ``sinks.tables``."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name and schema, given as DDL of the form ``name type, name type``."""

    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    # Files are sorted by these columns to enable data skipping when filtering on them.
    sort_by: tuple[str, ...] = ()
    # Metrics (counts and sums, as ``aggregate AS name``) recorded on each write besides the row count.
    totals: tuple[str, ...] = ()

    @property
    def folder(self) -> str:
        return f"{self.name}.parquet"

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


def string_columns_ddl(*names: str) -> str:
    """Return DDL that declares each name as a string column."""
    return ", ".join(f"{name} string" for name in names)


# The partition column of every output table.
BATCH_ID = "batch_id"

# The composite key that identifies a file in feed lines and staged rows.
FILE_KEY = ["file_id", "vendor"]
# The grain of weekly sales: one row (a *cell*) per location, product and week.
CELL_KEY = ["loc_id", "prod_id", "trans_date"]

PLACE_COLUMNS = ("address", "city", "county", "state", "postal_code")

# The fields of a feed line. Null means the file has no such column; '' means the value is empty.
MAPPED_COLUMNS = (
    "trans_date",
    "store_code",
    "store_name",
    *PLACE_COLUMNS,
    "product",
    "product_upc",
    "sales",
    "eq_units",
)
LINE_COLUMNS = (*MAPPED_COLUMNS, "brand", "flavor", "strength")

# The columns of a cleaned sales record, shared by canonical CSV files and the staging table.
SALE_TEXT_COLUMNS = (
    "store_code",
    "store",
    "store_name",
    *PLACE_COLUMNS,
    "product",
    "product_upc",
)
SALE_COLUMNS = (
    "trans_date",
    "week_ending",
    *SALE_TEXT_COLUMNS,
    "prod_id",
    "eq_units",
    "sales",
)
SALE_DDL = (
    f"trans_date timestamp_ntz, week_ending date, {string_columns_ddl(*SALE_TEXT_COLUMNS)}, "
    "prod_id bigint, eq_units double, sales double"
)

UNKNOWN_PRODUCT = 0
STORE_TYPE = 1
MARKET_TYPE = 2

FEED_RULES = Table(
    "feed_rules",
    "vendor string, ordinal int, layout string, rules_json string, columns_json string",
)
STORED_OBJECTS = Table(
    "stored_objects",
    "object_id bigint, object_key string, modified_at timestamp_ntz, content binary",
)
# A separate object store for binary workbooks.
LEGACY_OBJECTS = Table("legacy_objects", STORED_OBJECTS.ddl)
REPORT_RUNS = Table(
    "report_runs",
    "run_id bigint, run_name string, status string, ended_at timestamp_ntz, "
    "file_name string, content binary",
)
FEED_LINES = Table(
    "feed_lines",
    "file_id bigint, line_no bigint, vendor string, landed_at timestamp_ntz, "
    + string_columns_ddl(*LINE_COLUMNS),
)
STAGED_ROWS = Table(
    "staged_rows", f"file_id bigint, vendor string, loaded_at timestamp_ntz, {SALE_DDL}"
)
FACT_POS = Table(
    "fact_pos",
    "loc_id bigint, prod_id bigint, trans_date date, "
    "trans_qty decimal(18,2), total_sales decimal(18,4)",
)
DIM_PRODUCT = Table(
    "dim_product",
    "prod_id bigint, upc string, prod_name string, brand_id bigint, "
    + string_columns_ddl("flavour", "strength", "pack_cnt", "pouch_cnt"),
)
DIM_LOCATION = Table(
    "dim_location",
    "loc_id bigint, loc_type int, loc_name string, store_code string, address string, "
    "city_id bigint, state_id bigint, county_id bigint",
)
DIM_CITY = Table("dim_city", "city_id bigint, city_name string, postal_code string")
DIM_BRAND = Table("dim_brand", "brand_id bigint, brand_name string")
DIM_STATE = Table("dim_state", "state_id bigint, state_name string")
DIM_COUNTY = Table("dim_county", "county_id bigint, county_name string")
