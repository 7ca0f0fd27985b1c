"""Jobs that ingest a folder containing ``mail/``, ``pos-files/``, etc. into the object store.

They write ``stored_objects.parquet`` under ``out_dir``. Set ``out_dir`` to the input table
directory to make the objects available to the other jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillfeed.plans.intake import ingest_objects
from tillfeed.schemas import STORED_OBJECTS
from tillfeed.sinks.lake import Lake
from tillfeed.sources.folder import list_folder
from tillfeed.streaming.ingest import start_file_ingestion


def import_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a folder's new and changed files into the object store, and return all objects."""
    lake = Lake(spark, out_dir)
    with lake.next_batch("intake") as batch:
        ingest_objects(batch, list_folder(spark, str(folder)), str(folder))
    return lake.read(STORED_OBJECTS).select(*STORED_OBJECTS.columns)


def stream_import_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream files into the object store as they arrive in a folder, and return all objects."""
    lake = Lake(spark, out_dir)
    start_file_ingestion(folder, lake, every).awaitTermination()
    return lake.read(STORED_OBJECTS).select(*STORED_OBJECTS.columns)
