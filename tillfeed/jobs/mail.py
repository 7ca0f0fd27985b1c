"""Jobs that process incoming mail and fetch the reports referenced in notifications."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.operators import alerts, reports, routing
from tillfeed.operators.rules import expand_rules
from tillfeed.plans import mail
from tillfeed.schemas import FEED_RULES, REPORT_RUNS, STORED_OBJECTS
from tillfeed.scratch import materialize
from tillfeed.settings import Settings
from tillfeed.sinks import tables
from tillfeed.sinks.lake import Lake
from tillfeed.sources.inputs import InputReader
from tillfeed.sources.mail import (
    TEXT_FIELDS,
    explode_attachments,
    filter_mail_objects,
    parse_messages,
)

_RUN_FILE_COLUMNS = (
    "run_id",
    "member_no",
    "status",
    "file_name",
    "size_bytes",
    "sha256",
)


def expand_feed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the vendors' JSON settings and column mappings into one ordered table for review."""
    rules = InputReader(spark, data_dir).read(FEED_RULES)
    if rules.isEmpty():
        raise ValueError("there are no vendor rules")
    return expand_rules(rules)


def parse_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw mail archive into a table of senders, subjects and bodies."""
    messages = _read_messages(InputReader(spark, data_dir))
    return messages.select("object_id", "message_id", *TEXT_FIELDS, "n_attachments")


def list_mail_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every attachment that has a name and content, with its size and digest."""
    return explode_attachments(
        _read_messages(InputReader(spark, data_dir), with_content=True)
    )


def score_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a match score per vendor for each message that has a sender."""
    inputs = InputReader(spark, data_dir)
    messages_with_sender = _read_messages(inputs).filter(F.col("sender") != "")
    scored_messages = routing.with_scores(messages_with_sender, inputs.settings())
    return scored_messages.select("object_id", F.inline("scores"))


def route_mail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Route each message to its vendor, land its feed files, and separate report notifications.

    Returns one outcome per message. Mail that matches no vendor triggers an alert.
    """
    lake = _run_mail_routing(InputReader(spark, data_dir), out_dir, options)
    return lake.read(tables.MAIL_OUTCOMES).select(*tables.MAIL_OUTCOMES.columns)


def land_mail_attachments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Store the attachments that pass their vendor's filters, and list the stored files."""
    journal = _run_mail_routing(InputReader(spark, data_dir), out_dir, options).read(
        tables.MAIL_JOURNAL
    )
    return journal.filter(F.col("path").isNotNull()).select(
        "object_id", "position", "vendor", "file_name", "size_bytes", "sha256"
    )


def mail_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Route new mail and return the outcome of each message and attachment as JSON events."""
    journal = _run_mail_routing(InputReader(spark, data_dir), out_dir, options).read(
        tables.MAIL_JOURNAL
    )
    return alerts.mail_events(journal)


def unknown_sender_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Summarize mail that matches no vendor by sender, so the vendor settings can be updated.

    The underlying messages are written first, one row per message.
    """
    inputs = InputReader(spark, data_dir)
    routed_messages = routing.route_messages(
        _read_messages(inputs), inputs.settings(**options)
    )
    unmatched_messages = routed_messages.filter(
        F.col("status") == routing.UNKNOWN_VENDOR
    )
    with Lake(spark, out_dir).next_batch("unknown_senders") as batch:
        messages = batch.append(tables.UNKNOWN_SENDER_MESSAGES, unmatched_messages)
        return batch.append(tables.UNKNOWN_SENDERS, alerts.unknown_senders(messages))


def extract_report_names(
    spark: SparkSession, data_dir: str, notifier: str = Settings.notifier
) -> DataFrame:
    """Extract the report name from each notification sent by the market panel's portal."""
    notifications = reports.find_notifications(
        _read_messages(InputReader(spark, data_dir)), notifier
    )
    return notifications.select("object_id", "report_name")


def latest_completed_runs(
    spark: SparkSession, data_dir: str, notifier: str = Settings.notifier
) -> DataFrame:
    """Return the latest completed run of each report referenced in a notification."""
    inputs = InputReader(spark, data_dir)
    return reports.get_latest_runs(
        materialize(_read_report_requests(inputs, notifier)), inputs.read(REPORT_RUNS)
    )


def expand_report_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_vendor: str = Settings.report_vendor,
) -> DataFrame:
    """Extract each run's download into individual landed files, or report why it has none.

    A file that cannot be written has status ``landing_failed`` until a later job run succeeds.
    """
    runs = InputReader(spark, data_dir).read(REPORT_RUNS)
    lake = Lake(spark, out_dir)
    with lake.next_batch("archives") as batch:
        mail.land_new_runs(batch, runs, report_vendor)
    return reports.deduplicate_run_files(lake.read(tables.RUN_FILES)).select(
        *_RUN_FILE_COLUMNS
    )


def fetch_notified_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    notifier: str = Settings.notifier,
    report_vendor: str = Settings.report_vendor,
) -> DataFrame:
    """Land the files of the latest report run that had completed as of each notification.

    A notification that yields no files produces one row with the reason in its status. With
    ``no_run`` or ``landing_failed`` it stays pending and later job runs retry it. A notification
    is also reprocessed if a newer report run that had completed by then is listed afterwards.
    """
    inputs = InputReader(spark, data_dir)
    lake = Lake(spark, out_dir)
    with lake.next_batch("reports") as batch:
        requests = materialize(_read_report_requests(inputs, notifier))
        mail.fetch_reports(batch, requests, inputs.read(REPORT_RUNS), report_vendor)
    latest_attempts = reports.get_latest_attempts(lake.read(tables.FETCHED_REPORTS))
    return latest_attempts.select("object_id", "report_name", *_RUN_FILE_COLUMNS)


def _read_messages(inputs: InputReader, with_content: bool = False) -> DataFrame:
    return parse_messages(
        filter_mail_objects(inputs.read(STORED_OBJECTS)), with_content
    )


def _read_report_requests(inputs: InputReader, notifier: str) -> DataFrame:
    return reports.find_notifications(_read_messages(inputs), notifier).dropna(
        subset="report_name"
    )


def _run_mail_routing(
    inputs: InputReader, out_dir: str | None, options: dict[str, Any]
) -> Lake:
    lake = Lake(inputs.spark, out_dir)
    with lake.next_batch("mail") as batch:
        mail.route_mail(batch, inputs.read(STORED_OBJECTS), inputs.settings(**options))
    return lake
