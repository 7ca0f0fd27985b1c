"""The landing zone, which stores delivered files by vendor under their original names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.codecs.batches import flat_map_rows
from tillfeed.codecs.store import FileStore
from tillfeed.folders import Folder
from tillfeed.sources import long_csv
from tillfeed.sources.grids import NULL_MARKERS, read_stored_blocks
from tillfeed.sources.objects import GRID_KEY, LandedFiles

_FILES_PER_TASK = 5_000


def get_file_store(spark: SparkSession, root: str) -> FileStore:
    """Resolve ``root`` through the session and return a file store that executors can use."""
    return FileStore(Folder(spark, root).uri())


def land_files(files: DataFrame, root: str, label: Column) -> DataFrame:
    """Write each row's ``content`` under ``root``, in a directory by ``vendor`` and ``label``.

    The content is replaced with ``size_bytes``, ``sha256`` and a relative ``path``. A failed write
    sets ``landing_error`` instead of the path, and rows without content pass through.
    The writes run lazily on executors when the result is evaluated, and are idempotent.
    """
    store = get_file_store(files.sparkSession, root)

    def land_file(
        path_parts: list[str], content: bytes | None
    ) -> list[tuple[str | None, str | None]]:
        return [(None, None) if content is None else store.land(*path_parts, content)]

    with_metadata = files.withColumns(
        {
            "size_bytes": F.octet_length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
            "place": F.array("vendor", label, "file_name"),
        }
    )
    return flat_map_rows(
        with_metadata,
        land_file,
        ["place", "content"],
        "path string, landing_error string",
    )


def fetch_files(
    manifest: DataFrame, root: str, n_files: int | None = None
) -> DataFrame:
    """Replace each row's ``path`` with the file's ``content``, without listing any directory.

    Pass ``n_files`` to avoid counting the manifest.
    """
    store = get_file_store(manifest.sparkSession, root)
    n_files = manifest.count() if n_files is None else n_files
    return _read_contents(
        manifest, n_files, lambda path: [(store.read(path),)], ["path"]
    )


def fetch_versions(manifest: DataFrame, root: str, n_files: int) -> DataFrame:
    """Like ``fetch_files``, for files that may be modified or moved concurrently.

    Each row also needs its file's modification time in ``micros``. Files deleted or modified since
    then are skipped, so the content always matches the listed version.
    """
    store = get_file_store(manifest.sparkSession, root)

    def read(path: str, micros: int) -> list[tuple[bytes]]:
        content = store.read_version(path, micros)
        return [] if content is None else [(content,)]

    return _read_contents(manifest, n_files, read, ["path", "micros"])


def fetch_blocks(
    manifest: DataFrame,
    root: str,
    n_files: int,
    null_markers: frozenset[str] = NULL_MARKERS,
) -> DataFrame:
    """Replace each row's ``path`` with the grid blocks parsed from that file."""
    store = get_file_store(manifest.sparkSession, root)
    return read_stored_blocks(
        _repartition_manifest(manifest, n_files), store, null_markers
    )


def fetch_grids(manifest: DataFrame, root: str) -> Iterator[DataFrame]:
    """Like ``iter_grid_passes``, for rows with ``path`` and ``size_bytes`` instead of content."""
    is_large = long_csv.is_long_csv(F.col("size_bytes"))
    size_stats = manifest.agg(
        F.count_if(~is_large), F.sum(F.when(is_large, F.col("size_bytes")))
    )
    n_other_files, large_csv_bytes = size_stats.first()
    yield fetch_blocks(
        manifest.filter(~is_large).drop("size_bytes"), root, n_other_files
    )
    if large_csv_bytes:
        store = get_file_store(manifest.sparkSession, root)
        yield long_csv.read_files(
            manifest.filter(is_large), store, large_csv_bytes, NULL_MARKERS
        )


def to_landed_files(manifest: DataFrame, root: str) -> LandedFiles:
    """Wrap ``land_files`` rows that have a ``file_id``. Paths are shuffled, never file content."""
    paths = manifest.select("file_id", "path")
    metadata = manifest.drop("path").withColumn(
        "batch_label", F.lit(None).cast("string")
    )
    return LandedFiles(
        metadata.select("file_id", "vendor"),
        lambda ids: metadata.join(ids, "file_id", "left_semi"),
        lambda df: fetch_grids(
            df.select(*GRID_KEY, "size_bytes").join(paths, "file_id"), root
        ),
        lambda df: fetch_files(df.join(paths, "file_id"), root),
    )


def _read_contents(
    manifest: DataFrame,
    n_files: int,
    read: Callable[..., list[tuple[bytes]]],
    input_cols: list[str],
) -> DataFrame:
    repartitioned = _repartition_manifest(manifest, n_files)
    return flat_map_rows(
        repartitioned,
        read,
        input_cols,
        "content binary",
        weigh=lambda record: len(record[0]),
    )


def _repartition_manifest(manifest: DataFrame, n_files: int) -> DataFrame:
    # Each tiny row represents a whole file, so size-based partitioning gives far too few tasks.
    n_partitions = max(
        manifest.sparkSession.sparkContext.defaultParallelism,
        n_files // _FILES_PER_TASK,
    )
    return manifest.repartition(n_partitions, "path")
