"""Locate header rows below any title lines and detect schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.codecs.blocks import HEAD_ROWS
from tillfeed.functions.text import stripped
from tillfeed.settings import Settings
from tillfeed.sources.grids import file_head_rows, filter_first_blocks


def with_header(blocks: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Add each file's ``header_idx``, ``header_cells`` and stripped ``header``; null if not found.

    Titles and headers occur once, whereas sales rows repeat their date, store or market. The search
    therefore finds the first value to repeat as a row's leftmost non-null cell, treats its first
    occurrence as the start of the data, and takes the row above as the header. A vendor's
    ``header_row`` setting overrides the search.
    """
    head = F.col("head")
    first_positions = F.transform(
        "leads", lambda value: F.array_position("leads", value).cast("int") - 1
    )
    data_start = F.get(
        head, F.get(F.filter(first_positions, lambda first_pos, i: first_pos < i), 0)
    ).row_idx
    header_idx = F.nullif(data_start, F.lit(0)) - 1
    if settings:
        configured_idx = settings.per_vendor(lambda feed: feed.header_row, "bigint")
        header_idx = F.coalesce(configured_idx, header_idx)
    header_cells = F.flatten(
        F.filter(head, lambda row: row.row_idx == F.col("header_idx")).cells
    )
    return (
        blocks.withColumn(
            "head", F.filter(file_head_rows(), lambda row: row.row_idx < HEAD_ROWS)
        )
        .withColumn(
            "leads", F.transform(head, lambda row: F.get(F.array_compact(row.cells), 0))
        )
        .withColumn("header_idx", header_idx)
        .withColumn(
            "header_cells", F.when(F.col("header_idx").isNotNull(), header_cells)
        )
        .withColumn("header", F.transform("header_cells", stripped))
        .drop("head", "leads")
    )


def find_barcode_headers(blocks: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``with_header`` columns for each file's first row containing the barcode header.

    The row can be anywhere in the file. Files with no such row are excluded.
    """
    barcode_header = settings.per_vendor(
        lambda feed: feed.columns.get("product_upc"), "string"
    )
    matching_rows = F.filter(
        "rows",
        lambda row: F.array_contains(F.transform(row.cells, stripped), barcode_header),
    )
    first_match = F.min(F.get(matching_rows, 0)).alias("first")
    return (
        blocks.groupBy("file_id")
        .agg(first_match)
        .filter(F.col("first").isNotNull())
        .select("file_id", "first.*", F.transform("first.cells", stripped))
        .toDF("file_id", "header_idx", "header_cells", "header")
    )


def list_headers(blocks: DataFrame) -> DataFrame:
    """Return one row per non-empty file, with its header row index and ``|``-delimited header."""
    return with_header(filter_first_blocks(blocks)).select(
        "file_id", "header_idx", F.array_join("header", "|").alias("header")
    )


def mapped_headers(settings: Settings) -> Column:
    """Return the source headers configured for the row's vendor, in column mapping order."""
    return settings.per_vendor(
        lambda feed: list(feed.columns.values()), "array<string>"
    )


def detect_header_changes(blocks: DataFrame, settings: Settings) -> DataFrame:
    """Report, per vendor, mapped headers missing from files and unmapped headers present in them.

    Files with no mapped headers are excluded, since header detection probably failed for them.
    """
    actual, expected = F.col("sent"), F.col("mapped")
    changes = F.create_map(
        F.lit("missing"),
        F.array_except(expected, actual),
        F.lit("unmapped"),
        F.array_except(actual, expected),
    )
    return (
        with_header(filter_first_blocks(blocks), settings)
        .withColumn("sent", F.filter("header", lambda name: name != ""))
        .withColumn("mapped", mapped_headers(settings))
        .select(
            "vendor",
            "modified_at",
            F.explode(F.when(F.arrays_overlap(actual, expected), changes)).alias(
                "kind", "headers"
            ),
        )
        .withColumn("header", F.explode("headers"))
        .groupBy("vendor", "kind", "header")
        .agg(
            F.count("*").alias("n_files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
