"""Definitions of the tables and folders that flows write to a lake, apart from the dimensions."""

from __future__ import annotations

from tillfeed.schemas import (
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_POS,
    FILE_KEY,
    PLACE_COLUMNS,
    SALE_DDL,
    STAGED_ROWS,
    UNKNOWN_PRODUCT,
    Table,
    string_columns_ddl,
)

# Folders for non-Parquet output.
LANDING_FOLDER = "pos-files"
CANONICAL_CSV_FOLDER = "pos_transformed"
EXPORT_FOLDER = "staging_export"
MAIL_EVENTS_FOLDER = "mail_events"
FILE_EVENTS_FOLDER = "file_events"
# Marks batches whose files have completed every transform step.
TRANSFORMED_MARKER = "_transformed"
# Marks mail batches that have been propagated to the fact table, even if they produced no facts.
PROPAGATED_MARKER = "_carried"

_FILE_DDL = "file_id bigint, vendor string"
_STORAGE_DDL = "size_bytes bigint, sha256 string, path string"
_ARRIVAL_DDL = (
    f"{_FILE_DDL}, batch_label string, file_name string, modified_at timestamp_ntz, "
    "size_bytes bigint, sha256 string, is_repeat boolean"
)
_MESSAGE_DDL = (
    "message_id string, modified_at timestamp_ntz, sender string, subject string, "
    "n_attachments int, scores array<struct<vendor:string,score:int>>"
)
_TOTALS_DDL = "trans_qty decimal(28,2), total_sales decimal(28,4)"
_SALES_TOTALS = (
    "count_if(loc_id IS NULL) AS n_unlocated",
    f"count_if(prod_id = {UNKNOWN_PRODUCT}) AS n_unknown_product",
    "sum(trans_qty) AS trans_qty",
    "sum(total_sales) AS total_sales",
)
_LANDING_TOTALS = ("count(path) AS n_landed", "count(landing_error) AS n_failed")

# Mail and reports.
MAIL_OUTCOMES = Table(
    "mail_outcomes",
    "object_id bigint, status string, vendor string, score int, report_name string, n_landed int",
)
MAIL_JOURNAL = Table(
    "mail_journal",
    f"{MAIL_OUTCOMES.ddl}, {_MESSAGE_DDL}, decode_error string, "
    f"position int, file_name string, wanted boolean, {_STORAGE_DDL}, landing_error string",
    totals=_LANDING_TOTALS,
)
REPORT_REQUESTS = Table(
    "report_requests", "object_id bigint, modified_at timestamp_ntz, report_name string"
)
UNKNOWN_VENDOR_ALERTS = Table(
    "unknown_vendor_alerts", f"object_id bigint, {_MESSAGE_DDL}"
)
UNKNOWN_SENDER_MESSAGES = Table("unknown_sender_messages", UNKNOWN_VENDOR_ALERTS.ddl)
UNKNOWN_SENDERS = Table(
    "unknown_senders",
    "sender string, n_messages bigint, n_attachments bigint, first_seen timestamp_ntz, "
    "last_seen timestamp_ntz, latest_subject string, message_ids string",
)
RUN_FILES = Table(
    "run_files",
    f"run_id bigint, member_no int, status string, file_name string, {_STORAGE_DDL}, "
    "landing_error string",
    totals=_LANDING_TOTALS,
)
COMPLETED_RUNS = Table(
    "finished_runs",
    "run_id bigint, run_name string, status string, ended_at timestamp_ntz",
)
_ATTEMPT = f"{REPORT_REQUESTS.ddl}, attempt int, ended_at timestamp_ntz"
SELECTED_RUNS = Table("chosen_runs", f"{_ATTEMPT}, run_id bigint")
FETCHED_REPORTS = Table("fetched_reports", f"{_ATTEMPT}, {RUN_FILES.ddl}")
LANDED_FILES = Table(
    "landed_files",
    f"{_FILE_DDL}, object_id bigint, position int, file_name string, modified_at timestamp_ntz, "
    + _STORAGE_DDL,
)

# Landed files and their processing results.
ARRIVALS = Table("arrivals", _ARRIVAL_DDL)
FILE_LEDGER = Table(
    "file_ledger",
    f"{_ARRIVAL_DDL}, verdict string, n_lines bigint, n_kept bigint, latest_at timestamp_ntz, "
    "week_ending date, detail string",
    totals=(
        "count_if(verdict = 'accepted') AS n_accepted",
        "count_if(is_repeat) AS n_repeats",
        "sum(size_bytes) AS size_bytes",
        "sum(n_lines) AS n_lines",
    ),
)
QUARANTINE = Table(
    "quarantine",
    f"{_FILE_DDL}, file_name string, reason string, detail string, content binary",
)
FILE_ERRORS = Table(
    "file_faults",
    f"{_FILE_DDL}, verdict string, field string, row_idx bigint, col_idx int, cell string, "
    "header string, message string",
)
RECOVERED_FILES = Table(
    "recoveries",
    f"{_FILE_DDL}, old_verdict string, verdict string, header_idx bigint, week_ending date, "
    "n_lines bigint, line_qty decimal(28,2), line_sales decimal(28,4), date_formats array<string>",
)
REJECTED_FILES = Table("rejected_files", f"{_FILE_DDL}, reason string")
UNREADABLE_FILES = Table(
    "unreadable_files", f"{_FILE_DDL}, file_name string, error string"
)
WEEK_DECISIONS = Table(
    "week_decisions", f"{_FILE_DDL}, week_ending date, n_lines bigint, decision string"
)
CANONICAL_ROWS = Table(
    "canonical_rows",
    f"{_FILE_DDL}, batch_label string, base_name string, row_idx bigint, col_idx int, {SALE_DDL}, "
    "match_tier int",
    totals=("count_if(match_tier IS NULL) AS n_unmatched",),
)
CANONICAL_FILES = Table(
    "canonical_files", f"{_FILE_DDL}, batch_label string, path string"
)
BACKFILLED_ROWS = Table(
    "backfilled_rows",
    "file_id bigint, line_no bigint, vendor string, week_ending date, store_code string, "
    "product_upc string, sales double, eq_units double",
    partition_by=("vendor", "week_ending"),
)

# Dimension maintenance.
AREA_LOOKUPS = {
    area: Table(
        f"{area}_lookups", f"{area} string, known_{area}_id bigint, {area}_id bigint"
    )
    for area in ("state", "county")
}
CITY_LOOKUPS = Table(
    "city_lookups",
    "city string, postal_code string, known_city_id bigint, added boolean, city_id bigint",
)
NEW_STORE_ALERTS = Table(
    "new_store_alerts",
    f"{_FILE_DDL}, loc_id bigint, loc_type int, {string_columns_ddl('loc_name', 'store_code', *PLACE_COLUMNS)}, "
    "known_city_id bigint, known_county_id bigint, known_state_id bigint, "
    "city_id bigint, county_id bigint, state_id bigint",
)
NEW_PRODUCT_ALERTS = Table(
    "new_product_alerts",
    f"{_FILE_DDL}, line_no bigint, brand string, {DIM_PRODUCT.ddl}",
)
DIMENSION_ALERT_ITEMS = Table(
    "dimension_alert_items", "vendor string, kind string, item string"
)
DIMENSION_DIGESTS = Table(
    "dimension_digests", "vendor string, kind string, n_items bigint, listing string"
)

# Staging and warehouse tables. Audit and fact rows include their source file for lineage.
STAGED_FILES = Table("staged_files", f"{_FILE_DDL}, file_name string")
STAGING = Table(STAGED_ROWS.name, f"{STAGED_ROWS.ddl}, row_idx bigint")
STAGING_CHANGES = Table("staging_changes", STAGED_ROWS.ddl)
REPAIRED_STAGING = Table("repaired_staging", STAGED_ROWS.ddl)
REMATCHED_ROWS = Table(
    "rematched_rows",
    "stale_id bigint, barcode string, file_id bigint, week_ending date, n_rows bigint, "
    "prod_id bigint, match_tier int",
)
EXPORTED_FILES = Table("exported_files", CANONICAL_FILES.ddl)
AUDIT = Table(
    "audit_pos",
    "loc_id bigint, prod_id bigint, store_code string, city_id bigint, state_id bigint, "
    "county_id bigint, address string, keys_used string, product_upc string, trans_date date, "
    f"trans_qty decimal(18,2), total_sales decimal(18,4), {_FILE_DDL}",
    totals=_SALES_TOTALS,
)
AUDIT_COLUMNS = [name for name in AUDIT.columns if name not in FILE_KEY]
GEOGRAPHY_AUDIT = Table("audit_pos_by_geography", AUDIT.ddl, totals=_SALES_TOTALS)
LOADED_FACTS = Table(
    FACT_POS.name,
    f"{FACT_POS.ddl}, {_FILE_DDL}",
    sort_by=("trans_date",),
    totals=_SALES_TOTALS,
)
REPLAYED_FILES = Table(
    "replayed_files",
    f"{_FILE_DDL}, turn bigint, reason string, latest_at timestamp_ntz, week_ending date",
)
REPLAY_LEDGER = Table(
    "replay_ledger",
    f"{_FILE_DDL}, status string, n_new_products bigint, n_new_stores bigint, n_rows bigint, "
    f"n_unlocated bigint, n_unknown_product bigint, {_TOTALS_DDL}",
)

# Corrections. Each batch of the merged tables is a full snapshot of the star schema.
SURVIVOR_IDS = Table("kept_ids", "kind string, old_id bigint, kept_id bigint")
MERGED_PRODUCTS = Table("merged_dim_product", DIM_PRODUCT.ddl)
MERGED_LOCATIONS = Table("merged_dim_location", DIM_LOCATION.ddl)
MERGED_FACTS = Table(
    "merged_fact_pos", FACT_POS.ddl, sort_by=("trans_date",), totals=_SALES_TOTALS
)
MERGES = Table(
    "merges",
    "kind string, kept_id bigint, name string, code string, n_members bigint, n_facts bigint, "
    f"n_moved bigint, {_TOTALS_DDL}",
)
WITHDRAWN_FILES = Table("withdrawn_files", _FILE_DDL)
WITHDRAWN_FACTS = Table("withdrawn_facts", LOADED_FACTS.ddl, totals=_SALES_TOTALS)

# Tables updated incrementally through ``sinks.keyed``.
WEEKLY_FACTS = Table(
    "weekly_facts",
    f"loc_id bigint, prod_id bigint, trans_date date, {_TOTALS_DDL}, action string, file_id bigint, "
    "merged_in string",
    sort_by=("trans_date",),
)
WEEKLY_TOTALS = Table(
    "weekly_totals",
    f"vendor string, week_ending date, prod_id bigint, n_rows bigint, {_TOTALS_DDL}, "
    "last_loaded_at timestamp_ntz",
)
REPORTING_PERIODS = Table(
    "reporting_spells",
    "vendor string, store_code string, first_at timestamp_ntz, last_at timestamp_ntz, "
    "n_rows bigint",
)
