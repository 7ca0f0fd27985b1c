"""List or stream the files in a directory or bucket as keyed objects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.codecs.batches import flat_map_rows
from tillfeed.codecs.folder_stream import FolderSource
from tillfeed.folders import Folder
from tillfeed.functions.dates import to_utc_ntz
from tillfeed.functions.paths import encode_key
from tillfeed.scratch import materialize_with_metrics
from tillfeed.session import set_defaults
from tillfeed.sinks.lake import CHECKPOINTS, COMMITS, DRAFTS, FINISHED
from tillfeed.sinks.landing import get_file_store

_INTERNAL_FOLDERS = (DRAFTS, COMMITS, FINISHED, CHECKPOINTS)
# Without this, an availableNow run stops after replaying an interrupted batch, leaving a backlog.
_AVAILABLE_NOW_CONF = {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` as ``(path, object_key, modified_at, micros)``.

    File content is not read. Paths are relative, and keys are the URL-encoded paths, as in arrival
    events. Spark's file sources skip empty files and names that start with ``.`` or ``_``, so
    executors list the directories breadth-first. Only this library's internal folders are excluded.
    """
    store, levels = get_file_store(spark, root), []
    folders = spark.range(1).select(F.lit("").alias("path"))
    n_folders = 1
    is_folder = F.col("micros").isNull() & ~F.col("path").isin(*_INTERNAL_FOLDERS)
    while n_folders:
        repartitioned = folders.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism), "path"
        )
        entries = flat_map_rows(
            repartitioned, store.entries, ["path"], "path string, micros long"
        )
        entries, metrics = materialize_with_metrics(
            entries, n_folders=F.count_if(is_folder)
        )
        levels.append(entries.dropna())
        folders = entries.filter(is_folder).select("path")
        n_folders = metrics["n_folders"]
    return _to_objects(reduce(DataFrame.unionByName, levels))


def stream_folder(spark: SparkSession, root: str, log_dir: str) -> DataFrame:
    """Stream the rows of ``list_folder``, emitting each version of a file once.

    ``log_dir`` maps stream offsets to files, so it must be kept with the checkpoint.
    """
    set_defaults(spark, _AVAILABLE_NOW_CONF)
    spark.dataSource.register(FolderSource)
    path_options = {
        "folder": Folder(spark, root).uri(),
        "log": Folder(spark, log_dir).uri(),
    }
    reader = spark.readStream.format(FolderSource.name())
    return _to_objects(
        reader.options(**path_options, skip=",".join(_INTERNAL_FOLDERS)).load()
    )


def _to_objects(files: DataFrame) -> DataFrame:
    return files.select(
        "path",
        encode_key(F.col("path")).alias("object_key"),
        to_utc_ntz(F.timestamp_micros("micros")).alias("modified_at"),
        "micros",
    )
