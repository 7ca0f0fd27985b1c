"""Read column statistics from Parquet footers without scanning any rows."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from tillfeed.codecs.batches import flat_map_rows


def read_row_group_max_dates(df: DataFrame, column: str) -> DataFrame:
    """Return a date column's maximum for each row group in the input files of ``df``.

    Use this only as a hint: files that lack statistics or that PyArrow cannot access yield no rows.
    """

    def read_max_dates(uri: str) -> list[tuple[date]]:
        try:
            filesystem, path = fs.FileSystem.from_uri(uri)
            footer = pq.read_metadata(path, filesystem=filesystem)
            col_idx = footer.schema.names.index(column)
            chunks = (
                footer.row_group(n).column(col_idx)
                for n in range(footer.num_row_groups)
            )
            return [(chunk.statistics.max,) for chunk in chunks if chunk.is_stats_set]
        except (OSError, OverflowError, ValueError):
            return []

    uris = pa.array(
        [uri.replace("s3a:", "s3:", 1) for uri in df.inputFiles()], pa.string()
    )
    files = df.sparkSession.createDataFrame(pa.table({"uri": uris}))
    return flat_map_rows(files, read_max_dates, ["uri"], f"{column} date")
