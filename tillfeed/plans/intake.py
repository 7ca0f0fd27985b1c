"""Ingest raw files into the object store that the other pipelines read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.operators.keys import with_sequential_ids
from tillfeed.schemas import STORED_OBJECTS
from tillfeed.scratch import materialize_with_metrics
from tillfeed.sinks.lake import Batch
from tillfeed.sinks.landing import fetch_versions

_VERSION_KEY = ["modified_at", "object_key"]


def ingest_objects(batch: Batch, listing: DataFrame, folder: str) -> None:
    """Append the files in ``listing`` that are not yet stored, assigning ids oldest first.

    This compacts many small files into a few large ones and opens only new files. A file that has
    changed since the last run is stored again as a new version. A file renamed or modified after
    it was listed, such as an upload in progress, is deferred until its final version is listed.
    """
    if batch.holds(STORED_OBJECTS.folder):
        return
    listing, metrics = materialize_with_metrics(
        listing, oldest=F.min("modified_at").cast("string")
    )
    stored = batch.lake.read(STORED_OBJECTS)
    recent_objects = stored.filter(
        F.col("modified_at") >= F.lit(metrics["oldest"]).cast("timestamp_ntz")
    )
    new_files, metrics = materialize_with_metrics(
        listing.join(recent_objects, _VERSION_KEY, "left_anti"), n=F.count("*")
    )
    if metrics["n"]:
        files_with_ids = with_sequential_ids(
            new_files, _VERSION_KEY, stored, "object_id"
        )
        batch.append(
            STORED_OBJECTS, fetch_versions(files_with_ids, folder, metrics["n"])
        )
