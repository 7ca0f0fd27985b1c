"""Query the object store, which holds mail, landed feeds and canonical CSV as raw bytes by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions import paths
from tillfeed.functions.dates import EPOCH
from tillfeed.sources.grids import iter_grid_passes
from tillfeed.sources.payloads import IdFilter, join_payloads

MAIL_PREFIX = "mail/"
LANDING_PREFIX = "pos-files/"
CANONICAL_PREFIX = "pos_transformed/"

# Deduplication key: files that match on these columns count as a single delivery.
DELIVERY_KEY = ["vendor", "file_name", "sha256"]
GRID_KEY = ["file_id", "vendor", "file_name"]


@dataclass(frozen=True)
class LandedFiles:
    """Files awaiting transformation. They can be filtered by id without reading their content."""

    # Columns: file_id and vendor.
    ids: DataFrame
    # Looks up vendor, batch_label, file_name, modified_at, size and digest for the given file ids.
    listing: Callable[[DataFrame], DataFrame]
    # Returns the ``iter_grid_passes`` output, with ``GRID_KEY``, for materialized listing rows.
    grids: Callable[[DataFrame], Iterable[DataFrame]]
    # Adds ``content`` to materialized rows with unique file ids.
    with_content: Callable[[DataFrame], DataFrame]

    def of_vendors(self, vendors: list[str]) -> LandedFiles:
        return replace(self, ids=self.ids.filter(F.col("vendor").isin(vendors)))


def under(objects: DataFrame, prefix: str) -> DataFrame:
    return objects.filter(F.col("object_key").startswith(prefix))


def extract_file_metadata(
    objects: DataFrame, vendor_in: Callable[[Column], Column] = paths.path_vendor
) -> DataFrame:
    """Return each object's file id, metadata parsed from its key, size, digest and content."""
    path = F.col("path")
    file_name = paths.last_segment("path")
    return objects.withColumn("path", paths.decode_key("object_key")).select(
        F.col("object_id").alias("file_id"),
        vendor_in(path).alias("vendor"),
        paths.extract_batch_label(path).alias("batch_label"),
        file_name.alias("file_name"),
        "modified_at",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
        "content",
    )


def filter_landing_objects(objects: DataFrame) -> DataFrame:
    """Return the feed files under the landing prefix, with their metadata."""
    return extract_file_metadata(under(objects, LANDING_PREFIX))


def get_landed_files(objects: DataFrame) -> LandedFiles:
    landed = under(objects, LANDING_PREFIX)
    files = extract_file_metadata(landed)

    def list_files(ids: DataFrame) -> DataFrame:
        id_filter = IdFilter.of(ids, "file_id")
        return id_filter.confirm(
            extract_file_metadata(id_filter.sift(landed, "object_id")).drop("content")
        )

    def read_grids(rows: DataFrame) -> Iterable[DataFrame]:
        id_filter = IdFilter.of(rows, "file_id")
        candidates = extract_file_metadata(id_filter.sift(landed, "object_id")).select(
            *GRID_KEY, "content"
        )
        return map(id_filter.confirm, iter_grid_passes(candidates))

    def with_content(rows: DataFrame) -> DataFrame:
        return join_payloads(rows, files.select("file_id", "content"), "file_id")

    return LandedFiles(
        files.select("file_id", "vendor"), list_files, read_grids, with_content
    )


def get_latest_per_prefix(objects: DataFrame) -> DataFrame:
    """Return the latest object per top-level prefix, breaking ties by smallest key, then id."""
    age = F.lit(EPOCH).cast("timestamp_ntz") - F.col("modified_at")
    latest = F.min(F.struct(age.alias("age"), "object_key", "object_id", "modified_at"))
    return (
        objects.groupBy(F.regexp_extract("object_key", r"\A[^/]*/", 0).alias("prefix"))
        .agg(latest.alias("newest"), F.count("*").alias("n_objects"))
        .select(
            "prefix",
            "newest.object_id",
            "newest.object_key",
            "newest.modified_at",
            "n_objects",
        )
    )
