"""End-to-end pipeline from landed files or mail to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillfeed.operators.alerts import summarize_load
from tillfeed.operators.stores import Geography
from tillfeed.parallel import run_concurrently
from tillfeed.plans import feeds, mail
from tillfeed.plans.staging import stage_rows
from tillfeed.plans.warehouse import load_warehouse
from tillfeed.schemas import DIM_LOCATION, REPORT_RUNS, STORED_OBJECTS
from tillfeed.settings import Settings
from tillfeed.sinks.lake import Batch
from tillfeed.sinks.star import StarSchema
from tillfeed.sinks.tables import (
    CANONICAL_ROWS,
    PROPAGATED_MARKER,
    LOADED_FACTS,
    MAIL_JOURNAL,
    TRANSFORMED_MARKER,
)
from tillfeed.sources.objects import LandedFiles


def load_files(
    batch: Batch, files: LandedFiles, star: StarSchema, settings: Settings
) -> None:
    """Transform new files of all layouts and load their rows against the updated dimensions.

    Also loads pending rows written to the same lake by a transform job.
    """
    feeds.transform_files(batch, files, star, settings)
    for pending_batch in batch.lake.pending(TRANSFORMED_MARKER, LOADED_FACTS.folder):
        staged = stage_rows(pending_batch, pending_batch.read(CANONICAL_ROWS))
        load_warehouse(pending_batch, staged, Geography.read(star.read))


def load_mail(
    batch: Batch,
    objects: DataFrame,
    runs: DataFrame,
    star: StarSchema,
    settings: Settings,
) -> None:
    """Route new mail, fetch the reports it announces, and load all resulting files.

    Also processes pending mail written to the same lake by a routing job.
    """
    _load_routed_batches(runs, star, settings)
    mail.journal_mail(batch, objects, settings)
    _load_routed_batches(runs, star, settings)


def retry_pending_mail(star: StarSchema, settings: Settings) -> None:
    """Retry attachments and reports that earlier batches could not land, ignoring new mail."""
    if not star.lake.has(MAIL_JOURNAL):
        return
    runs = star.listed(REPORT_RUNS)
    with star.lake.next_batch("catch_up") as batch:
        _load_routed_batches(runs, star, settings)
        pending_objects = mail.find_pending_objects(
            star.lake, star.listed(STORED_OBJECTS), runs
        )
        if pending_objects is not None:
            load_mail(batch, pending_objects, runs, star, settings)


def compute_loaded_totals(star: StarSchema) -> DataFrame:
    """Return control totals per vendor and week for all facts loaded into the lake."""
    return summarize_load(star.lake.read(LOADED_FACTS), star.added(DIM_LOCATION))


def _load_routed_batches(runs: DataFrame, star: StarSchema, settings: Settings) -> None:
    """Load routed batches into the fact table, finishing an interrupted batch before the next."""
    for routed_batch in star.lake.pending(MAIL_JOURNAL.folder, PROPAGATED_MARKER):
        load_files(
            routed_batch, _land_reports(routed_batch, runs, settings), star, settings
        )
        routed_batch.mark(PROPAGATED_MARKER)


def _land_reports(batch: Batch, runs: DataFrame, settings: Settings) -> LandedFiles:
    """Fetch a routed batch's reports and return them together with its attachments."""
    journal = batch.read(MAIL_JOURNAL)
    requests = mail.report_requests(journal)
    run_concurrently(
        batch.spark,
        lambda: mail.fetch_reports(batch, requests, runs, settings.report_vendor),
        lambda: mail.publish_outcomes(batch, journal),
    )
    return mail.register_landed_files(batch, journal, settings)
