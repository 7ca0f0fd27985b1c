"""Streaming entry points for the feed flows. Each function starts and returns a streaming query.

No watermarks are used, so late messages, files and rows are processed like any others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillfeed.functions.text import stripped
from tillfeed.operators.stores import Geography, count_store_mentions
from tillfeed.plans import (
    dimensions,
    end_to_end,
    feeds,
    intake,
    mail,
    staging,
    warehouse,
)
from tillfeed.schemas import REPORT_RUNS, Table
from tillfeed.settings import Settings
from tillfeed.sinks.lake import CHECKPOINTS, Batch, Lake
from tillfeed.sinks.star import StarSchema
from tillfeed.sinks.tables import STAGING_CHANGES
from tillfeed.sources.folder import stream_folder
from tillfeed.sources.objects import (
    CANONICAL_PREFIX,
    LANDING_PREFIX,
    MAIL_PREFIX,
    get_landed_files,
    under,
)
from tillfeed.streaming.runner import start_flow

WAREHOUSE_INTERVAL = "2 minutes"


def start_file_ingestion(
    folder: str, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append a folder's new and changed files to the object store. Only these trigger a batch."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        intake.ingest_objects(batch, batch_df, str(folder))

    files = stream_folder(
        lake.spark, str(folder), lake.path(f"{CHECKPOINTS}/folder_stream/files")
    )
    return start_flow(files, lake, "folder_stream", process_batch, interval)


def start_mail_routing(
    objects: DataFrame, lake: Lake, settings: Settings, interval: str | None = None
) -> StreamingQuery:
    """Route each incoming message and write its feed files to the landing prefix."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        mail.route_mail(batch, batch_df, settings)

    return start_flow(
        under(objects, MAIL_PREFIX), lake, "mail_stream", process_batch, interval
    )


def start_transform(
    objects: DataFrame,
    star: StarSchema,
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Transform each newly landed delivery into canonical CSV and extend the dimension tables."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        feeds.transform_files(batch, get_landed_files(batch_df), star, settings)

    return start_flow(
        under(objects, LANDING_PREFIX),
        star.lake,
        "landing_stream",
        process_batch,
        interval,
    )


def start_staging(
    objects: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming canonical CSV file to the staging table."""
    csv_objects = under(objects, CANONICAL_PREFIX)
    return start_flow(
        csv_objects, lake, "csv_stream", staging.stage_csv_files, interval
    )


def start_change_feed(
    staged: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Publish the rows added to staging since the last run, under their own batch id."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        batch.append(STAGING_CHANGES, batch_df)

    return start_flow(staged, lake, "change_stream", process_batch, interval)


def start_warehouse_load(
    staged: DataFrame,
    lake: Lake,
    read_dimension: Callable[[Table], DataFrame],
    interval: str | None = WAREHOUSE_INTERVAL,
) -> StreamingQuery:
    """Load new staging rows into the audit and fact tables, reloading dimensions for each batch."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        warehouse.load_warehouse(batch, batch_df, Geography.read(read_dimension))

    return start_flow(staged, lake, "warehouse_stream", process_batch, interval)


def start_store_dimension_updates(
    lines: DataFrame, star: StarSchema, settings: Settings, interval: str | None = None
) -> StreamingQuery:
    """Insert new stores from incoming lines that have both a chain and a store code."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        dimensions.extend_location_dimension(
            batch, star, count_store_mentions(batch_df, settings)
        )

    store_lines = lines.filter(
        settings.chain().isNotNull() & (stripped("store_code") != "")
    )
    return start_flow(store_lines, star.lake, "store_stream", process_batch, interval)


def start_product_dimension_updates(
    lines: DataFrame, star: StarSchema, settings: Settings, interval: str | None = None
) -> StreamingQuery:
    """Insert new competitor products from panel files. Each file must arrive in one micro-batch."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        dimensions.extend_product_dimension(batch, star, batch_df, settings)

    return start_flow(lines, star.lake, "product_stream", process_batch, interval)


def start_mail_to_fact(
    objects: DataFrame,
    star: StarSchema,
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Process each incoming message through all stages and into the fact table.

    A single checkpoint covers the whole pipeline, and the run history is reloaded for each batch.
    Pending reports and failed attachments are retried at startup and with each batch.
    """
    end_to_end.retry_pending_mail(star, settings)

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        end_to_end.load_mail(batch, batch_df, star.listed(REPORT_RUNS), star, settings)

    return start_flow(
        under(objects, MAIL_PREFIX), star.lake, "chain_stream", process_batch, interval
    )
