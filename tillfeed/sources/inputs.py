"""Read input tables, each stored as a Parquet file or directory named ``NAME.parquet``."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillfeed.folders import Folder
from tillfeed.schemas import BATCH_ID, FEED_RULES, Table
from tillfeed.session import SKEW_SETTINGS, set_defaults
from tillfeed.settings import Settings

# Files per core in each micro-batch, which limits how much of a backlog a restart reprocesses.
FILES_PER_CORE = 4
# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


class InputReader:
    """Reads input tables with their declared schemas. Each read reflects the current data."""

    def __init__(self, spark: SparkSession, data_dir: str):
        set_defaults(spark, SKEW_SETTINGS)
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        return (
            self.spark.read.schema(table.ddl).parquet(self._path(table)).drop(BATCH_ID)
        )

    def stream(self, table: Table, in_slices: bool = True) -> DataFrame:
        """Read the table as a stream that processes each Parquet file once.

        With ``in_slices=False``, rows written together always arrive in the same micro-batch.
        """
        path = self._path(table)
        if Folder(self.spark, path).is_file():
            # File streams require a directory or a glob, so use a glob that matches only this file.
            path = f"{self._data_dir}/{{{table.folder}}}"
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if in_slices:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxFilesPerTrigger", FILES_PER_CORE * cores)
        return reader.parquet(path).drop(BATCH_ID)

    def settings(self, **options: Any) -> Settings:
        return Settings.from_rules(self.read(FEED_RULES), **options)

    def _path(self, table: Table) -> str:
        return f"{self._data_dir}/{table.folder}"
