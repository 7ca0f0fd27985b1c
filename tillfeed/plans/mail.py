"""Route incoming mail and write its attachments and announced reports to the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.operators import reports, routing
from tillfeed.operators.alerts import mail_events
from tillfeed.operators.keys import with_sequential_ids
from tillfeed.parallel import run_concurrently
from tillfeed.scratch import materialize, materialize_with_metrics
from tillfeed.settings import Settings
from tillfeed.sinks import tables
from tillfeed.sinks.lake import Batch, Lake
from tillfeed.sinks.landing import land_files, to_landed_files
from tillfeed.sources.archives import expand_archives
from tillfeed.sources.mail import filter_mail_objects, parse_messages
from tillfeed.sources.objects import MAIL_PREFIX, LandedFiles, under
from tillfeed.sources.payloads import join_payloads


def journal_mail(batch: Batch, objects: DataFrame, settings: Settings) -> DataFrame:
    """Decode, route and land unprocessed messages in a single pass.

    Attachments that previously failed to write are retried. Returns the batch's journal, with
    one row per message and per attachment considered.
    """
    mail = _filter_pending_objects(batch.lake, objects)
    routed = routing.route_messages(parse_messages(mail, with_content=True), settings)
    is_pending = F.col("retry").isNull() | F.array_contains("retry", F.col("position"))
    pending_entries = routing.mail_journal(routed, settings).filter(is_pending)
    label = F.concat(F.lit("mail-"), F.col("object_id").cast("string"))
    return batch.append(
        tables.MAIL_JOURNAL, land_files(pending_entries, _landing_root(batch), label)
    )


def publish_outcomes(batch: Batch, journal: DataFrame) -> None:
    """Publish a journal's outcomes, report requests, unknown-vendor alerts and event log."""
    unknown_vendor_mail = routing.select_message_rows(journal, routing.UNKNOWN_VENDOR)
    run_concurrently(
        batch.spark,
        lambda: batch.append(
            tables.MAIL_OUTCOMES, routing.select_message_rows(journal)
        ),
        lambda: batch.append(tables.REPORT_REQUESTS, report_requests(journal)),
        lambda: batch.append(tables.UNKNOWN_VENDOR_ALERTS, unknown_vendor_mail),
        lambda: publish_events(batch, tables.MAIL_EVENTS_FOLDER, mail_events(journal)),
    )


def route_mail(batch: Batch, objects: DataFrame, settings: Settings) -> None:
    """Land the feeds attached to new mail and publish the outcome of each message."""
    publish_outcomes(batch, journal_mail(batch, objects, settings))


def publish_events(batch: Batch, folder: str, events: DataFrame) -> None:
    """Publish events as JSON lines."""
    batch.publish(folder, lambda path: events.select("event_json").write.text(path))


def report_requests(journal: DataFrame) -> DataFrame:
    notifications = routing.select_message_rows(journal, routing.REPORT_READY)
    return notifications.select(*tables.REPORT_REQUESTS.columns)


def land_runs(
    batch: Batch, run_ids: DataFrame, runs: DataFrame, vendor: str
) -> DataFrame:
    """Extract the downloads for ``run_ids`` and land their files under ``vendor``."""

    def land_run_files() -> DataFrame:
        selected_runs = join_payloads(run_ids.select("run_id"), runs, "run_id")
        members = expand_archives(selected_runs).withColumn("vendor", F.lit(vendor))
        label = F.concat(F.lit("run-"), F.col("run_id").cast("string"))
        status = F.nvl2("landing_error", F.lit(reports.LANDING_FAILED), "status")
        files = land_files(members, _landing_root(batch), label).withColumn(
            "status", status
        )
        return reports.deduplicate_run_files(files)

    return batch.append(tables.RUN_FILES, land_run_files)


def land_new_runs(batch: Batch, runs: DataFrame, vendor: str) -> None:
    """Land unprocessed runs and retry those with a file that failed to land."""
    pending_ids = runs.select("run_id")
    if batch.lake.has(tables.RUN_FILES):
        previous_files = reports.deduplicate_run_files(
            batch.lake.read(tables.RUN_FILES)
        )
        is_done = F.bool_and(F.col("status") != reports.LANDING_FAILED).alias("is_done")
        landed_runs = previous_files.groupBy("run_id").agg(is_done).filter("is_done")
        pending_ids = materialize(pending_ids.join(landed_runs, "run_id", "left_anti"))
    land_runs(batch, pending_ids, runs, vendor)


def fetch_reports(
    batch: Batch, requests: DataFrame, runs: DataFrame, vendor: str
) -> DataFrame:
    """Land the run matching each request and publish its files or the reason there are none.

    Earlier requests are retried if a write failed or if their run was listed only after the
    notification. New requests are therefore matched against all runs, and earlier ones only against
    newly finished runs. Each run is extracted once per batch, however many requests match it.
    """
    lake = batch.lake

    def select_runs() -> DataFrame:
        known_runs = lake.read(tables.COMPLETED_RUNS)
        batch.append(
            tables.COMPLETED_RUNS, reports.find_newly_finished_runs(runs, known_runs)
        )
        first_attempts = requests.withColumn("attempt", F.lit(1))
        if not lake.has(tables.FETCHED_REPORTS):
            return reports.match_requests_to_runs(first_attempts, runs)
        previous_fetches = lake.recall(
            tables.FETCHED_REPORTS, first_attempts, ["object_id"]
        )
        new_requests, metrics = materialize_with_metrics(
            first_attempts.join(previous_fetches, "object_id", "left_anti"),
            n=F.count("*"),
        )
        retries = reports.find_requests_to_retry(
            lake.read(tables.FETCHED_REPORTS), _find_unprocessed_runs(lake)
        )
        return (
            retries.unionByName(reports.match_requests_to_runs(new_requests, runs))
            if metrics["n"]
            else retries
        )

    def fetch_selected_runs() -> DataFrame:
        selected_runs = batch.append(tables.SELECTED_RUNS, select_runs)
        results = selected_runs.join(
            land_runs(batch, selected_runs, runs, vendor), "run_id", "left"
        )
        return results.fillna({"member_no": 0, "status": reports.NO_RUN})

    return batch.append(tables.FETCHED_REPORTS, fetch_selected_runs)


def find_pending_objects(
    lake: Lake, objects: DataFrame, runs: DataFrame
) -> DataFrame | None:
    """Return messages with attachments to retry, or None if no attachment or report is pending."""
    journal = lake.read(tables.MAIL_JOURNAL)
    failed_ids = journal.dropna(subset="landing_error").select("object_id").distinct()
    pending_ids = routing.find_pending_mail(failed_ids, journal).select("object_id")
    pending_ids, metrics = materialize_with_metrics(pending_ids, n=F.count("*"))
    new_runs = reports.find_newly_finished_runs(
        runs, lake.read(tables.COMPLETED_RUNS)
    ).union(_find_unprocessed_runs(lake))
    retries = reports.find_requests_to_retry(
        lake.read(tables.FETCHED_REPORTS), new_runs
    )
    if not metrics["n"] and retries.isEmpty():
        return None
    return join_payloads(pending_ids, objects, "object_id")


def register_landed_files(
    batch: Batch, journal: DataFrame, settings: Settings
) -> LandedFiles:
    """Assign file ids to the batch's attachments and all new report files, in the order sent.

    Includes reports written to the same lake by a fetch job.
    """
    registered_files = batch.lake.read(tables.LANDED_FILES)
    new_reports = (
        batch.lake.read(tables.FETCHED_REPORTS)
        .withColumns(
            {"vendor": F.lit(settings.report_vendor), "position": F.col("member_no")}
        )
        .join(registered_files, ["object_id", "position", "path"], "left_anti")
    )
    columns = [name for name in tables.LANDED_FILES.columns if name != "file_id"]
    new_files = (
        journal.select(*columns)
        .unionByName(new_reports.select(*columns))
        .dropna(subset="path")
    )
    manifest = batch.append(
        tables.LANDED_FILES,
        lambda: with_sequential_ids(
            new_files, ["object_id", "position", "path"], registered_files, "file_id"
        ),
    )
    if settings.retry_rejected:
        manifest = batch.lake.read(tables.LANDED_FILES)
    return to_landed_files(manifest, _landing_root(batch))


def _filter_pending_objects(lake: Lake, objects: DataFrame) -> DataFrame:
    """Select pending mail by id, so the content of processed messages is never shuffled."""
    if not lake.has(tables.MAIL_JOURNAL):
        return filter_mail_objects(objects).withColumn(
            "retry", F.lit(None).cast("array<int>")
        )
    mail = under(objects, MAIL_PREFIX)
    ids = mail.select("object_id")
    pending_mail = routing.find_pending_mail(
        ids, lake.recall(tables.MAIL_JOURNAL, ids, ["object_id"])
    )
    return join_payloads(materialize(pending_mail), mail, "object_id")


def _find_unprocessed_runs(lake: Lake) -> DataFrame:
    """Return recorded runs that have not yet been matched against earlier requests."""
    pending_batches = lake.pending(
        tables.COMPLETED_RUNS.folder, tables.FETCHED_REPORTS.folder
    )
    runs = lake.read(tables.COMPLETED_RUNS, [batch.id for batch in pending_batches])
    return runs.select(*tables.COMPLETED_RUNS.columns)


def _landing_root(batch: Batch) -> str:
    return batch.lake.path(tables.LANDING_FOLDER)
