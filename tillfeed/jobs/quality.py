"""Jobs that run data quality checks on the staging, fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.analytics import duplicates, quality, similarity
from tillfeed.operators.matching import build_barcode_index
from tillfeed.schemas import DIM_LOCATION, DIM_PRODUCT, FACT_POS, STAGED_ROWS
from tillfeed.sources.inputs import InputReader


def find_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose rows were loaded into staging more than once, and the original of each."""
    return quality.find_duplicate_loads(InputReader(spark, data_dir).read(STAGED_ROWS))


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and unreferenced IDs for every foreign key in the star schema."""
    return quality.check_referential_integrity(InputReader(spark, data_dir).read)


def reconcile_staging_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging to the fact table per vendor, showing lost or duplicated rows and sales."""
    inputs = InputReader(spark, data_dir)
    return quality.reconcile_fact_load(
        inputs.read(STAGED_ROWS), inputs.read(DIM_LOCATION)
    )


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged stores and markets that match zero or multiple locations, for review."""
    inputs = InputReader(spark, data_dir)
    return quality.find_unresolved_locations(
        inputs.read(STAGED_ROWS), inputs.read(DIM_LOCATION)
    )


def missing_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each location's weekly facts, so the missing files can be requested again."""
    return quality.find_missing_weeks(InputReader(spark, data_dir).read(FACT_POS))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between the end of a week and each vendor's files reaching staging."""
    return quality.summarize_arrival_delays(
        InputReader(spark, data_dir).read(STAGED_ROWS)
    )


def week_stamp_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data is assigned to the wrong week because a file gets one week ending."""
    return quality.summarize_week_drift(InputReader(spark, data_dir).read(STAGED_ROWS))


def weekly_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually high weekly quantities, e.g. from data entry errors or duplicate loads."""
    inputs = InputReader(spark, data_dir)
    return quality.find_volume_outliers(inputs.read(FACT_POS), inputs.read(DIM_PRODUCT))


def upc_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List barcode keys shared by multiple products, which cause join fan-out or a tie-break."""
    return build_barcode_index(InputReader(spark, data_dir).read(DIM_PRODUCT)).filter(
        F.col("n_products") > 1
    )


def cluster_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate product rows that have equivalent barcodes or the same name."""
    return duplicates.product_clusters(InputReader(spark, data_dir).read(DIM_PRODUCT))


def cluster_duplicate_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster location rows for the same store or market: re-entered, moved or renumbered."""
    return duplicates.location_clusters(InputReader(spark, data_dir).read(DIM_LOCATION))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of products with near-duplicate names, as candidates for merging."""
    return similarity.match_similar_products(
        InputReader(spark, data_dir).read(DIM_PRODUCT)
    )


def suggest_product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a product based on the description for staged rows with an unmatched barcode."""
    inputs = InputReader(spark, data_dir)
    return similarity.suggest_products(
        inputs.read(STAGED_ROWS), inputs.read(DIM_PRODUCT)
    )
