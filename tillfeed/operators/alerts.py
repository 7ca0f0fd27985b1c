"""Monitoring outputs for the feed pipeline: events, alerts, digests and run metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.constants import typed_literal
from tillfeed.functions.dates import format_iso_timestamp
from tillfeed.functions.text import or_empty
from tillfeed.operators import routing
from tillfeed.operators.conform import (
    content_rejection_reason,
    profile_files,
    assign_week_ending,
)
from tillfeed.operators.listings import concat_sorted_items
from tillfeed.operators.matching import count_matches
from tillfeed.operators.products import find_new_products
from tillfeed.operators.stores import (
    STORE_COLUMNS,
    Geography,
    count_store_mentions,
    list_stores_per_file,
)
from tillfeed.parallel import run_concurrently
from tillfeed.schemas import FILE_KEY, UNKNOWN_PRODUCT
from tillfeed.scratch import materialize
from tillfeed.settings import Settings

EVENT_COLUMNS = ("event", "vendor", "file_name", "event_at", "event_json")
MESSAGE_EVENTS = {
    routing.EMPTY_EMAIL: "email_empty",
    routing.NO_SENDER: "email_no_sender",
    routing.REPORT_READY: "report_requested",
    routing.REPORT_NAME_MISSING: "report_name_not_found",
    routing.UNKNOWN_VENDOR: "unknown_vendor",
    routing.PROCESSED: "email_processed",
}


def with_event(df: DataFrame, event: Column, *detail_cols: str) -> DataFrame:
    """Add ``event``, ``event_at`` and ``event_json``, a JSON line of both plus non-null details."""
    payload = F.struct(
        "event",
        format_iso_timestamp(F.col("event_at")).alias("timestamp"),
        *detail_cols,
    )
    events = df.withColumns({"event": event, "event_at": F.col("modified_at")})
    return events.withColumn(
        "event_json", F.to_json(payload, {"ignoreNullFields": "true"})
    )


def mail_events(journal: DataFrame) -> DataFrame:
    """Return one event per row of a landed mail journal."""
    is_message = F.col("position") == routing.MESSAGE_POSITION
    event = (
        F.when(
            is_message,
            typed_literal(MESSAGE_EVENTS, "map<string,string>")[F.col("status")],
        )
        .when(F.col("landing_error").isNotNull(), "upload_error")
        .when(F.col("wanted"), "file_uploaded")
        .otherwise("file_skipped")
    )
    detail_cols = (
        "object_id",
        "message_id",
        "vendor",
        "file_name",
        "path",
        "report_name",
    )
    events = with_event(journal, event, *detail_cols, "decode_error", "landing_error")
    return events.select("object_id", "position", *EVENT_COLUMNS)


def file_events(verdicts: DataFrame) -> DataFrame:
    """Return one event per landed file, named ``file_<verdict>``."""
    detail_cols = (
        "file_id",
        "vendor",
        "file_name",
        "size_bytes",
        "n_lines",
        "week_ending",
    )
    events = with_event(verdicts, F.concat(F.lit("file_"), "verdict"), *detail_cols)
    return events.select("file_id", *EVENT_COLUMNS)


def unknown_senders(unrouted: DataFrame) -> DataFrame:
    """Summarize materialized messages that matched no vendor, grouped by lowercased sender."""
    latest_subject = F.max_by(F.lower("subject"), F.struct("modified_at", "object_id"))
    messages = unrouted.withColumn("sender", F.lower("sender"))
    sender_stats = messages.groupBy("sender").agg(
        F.count("*").alias("n_messages"),
        F.sum("n_attachments").alias("n_attachments"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        latest_subject.alias("latest_subject"),
    )
    message_ids = concat_sorted_items(messages, ["sender"], "message_id", ",")
    return sender_stats.join(
        message_ids.withColumnRenamed("listing", "message_ids"), "sender"
    )


def list_new_dimension_items(
    new_stores: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Return one row per vendor and newly added store or product."""
    store_text = F.concat_ws("|", *map(or_empty, STORE_COLUMNS))
    stores = new_stores.select("vendor", F.lit("stores_added"), store_text)
    products = new_products.select("vendor", F.lit("products_added"), "upc")
    return stores.union(products).toDF("vendor", "kind", "item").distinct()


def dimension_digests(items: DataFrame) -> DataFrame:
    """Aggregate materialized ``list_new_dimension_items`` rows into a listing per vendor and kind."""
    keys = ["vendor", "kind"]
    counts = items.groupBy(*keys).agg(F.count("*").alias("n_items"))
    return counts.join(concat_sorted_items(items, keys, "item", "\n"), keys)


def compute_file_metrics(
    lines: DataFrame,
    products: DataFrame,
    brands: DataFrame,
    geography: Geography,
    settings: Settings,
) -> DataFrame:
    """Compute the per-file status and counts a transform run would produce with these dimensions."""

    def count_rows() -> DataFrame:
        status = F.coalesce(content_rejection_reason(), F.lit("ok"))
        profiles = materialize(
            profile_files(lines, settings).withColumn("status", status)
        )
        valid_lines = assign_week_ending(
            lines, profiles.filter(F.col("status") == "ok"), settings
        )
        output_counts = count_matches(valid_lines, products).select(
            *FILE_KEY, F.col("n_rows").alias("n_rows_out")
        )
        return profiles.select(*FILE_KEY, "status", "n_lines").join(
            output_counts, FILE_KEY, "left"
        )

    def count_stores() -> DataFrame:
        stores = list_stores_per_file(count_store_mentions(lines, settings), geography)
        return stores.groupBy(*FILE_KEY).agg(
            F.count("*").alias("n_stores"), F.count_if("is_new").alias("n_new_stores")
        )

    row_counts, store_counts = run_concurrently(
        lines.sparkSession, count_rows, count_stores
    )
    new_product_counts = (
        find_new_products(lines, products, brands, settings)
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("n_new_products"))
    )
    return (
        row_counts.join(store_counts, FILE_KEY, "left")
        .join(new_product_counts, FILE_KEY, "left")
        .fillna(0)
    )


def summarize_load(facts: DataFrame, added_locations: DataFrame) -> DataFrame:
    """Compute control totals per vendor and week."""
    flagged_facts = facts.join(
        added_locations.select("loc_id", F.lit(1).alias("added")), "loc_id", "left"
    )
    return flagged_facts.groupBy(
        "vendor", F.col("trans_date").alias("week_ending")
    ).agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("loc_id").isNull()).alias("n_unlocated"),
        F.count("added").alias("n_new_location"),
        F.count_if(F.col("prod_id") == UNKNOWN_PRODUCT).alias("n_unknown_product"),
        F.sum("trans_qty").alias("trans_qty"),
        F.sum("total_sales").alias("total_sales"),
    )
