"""Extract file metadata from object storage keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_VENDOR = "unknown"


def decode_key(key: Column | str) -> Column:
    """URL-decode an arrival event's key: ``+`` becomes a space and an unescaped ``%`` is kept."""
    return F.url_decode(F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25"))


def encode_key(path: Column) -> Column:
    """URL-encode a path, preserving slashes. This is the inverse of ``decode_key``."""
    return F.replace(F.url_encode(path), F.lit("%2F"), F.lit("/"))


def last_segment(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def second_segment(path: Column) -> Column:
    return F.get(F.split(path, "/"), 1)


def path_vendor(path: Column) -> Column:
    """Extract the vendor from ``prefix/vendor/[label/]name``."""
    return F.when(F.size(F.split(path, "/")) >= 3, second_segment(path)).otherwise(
        UNKNOWN_VENDOR
    )


def extract_batch_label(path: Column) -> Column:
    """Extract the label from ``prefix/vendor/label/name``, or null for a shorter path."""
    segments = F.split(path, "/")
    return F.when(F.size(segments) >= 4, F.get(segments, 2))


def base_name(file_name: Column) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def extension(file_name: Column) -> Column:
    """Return the lowercase extension without the dot, or '' if there is none."""
    return F.lower(F.regexp_extract(file_name, r"\.([^.]*)\z", 1))
