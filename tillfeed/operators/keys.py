"""Surrogate key generation that avoids moving new rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.functions.constants import typed_literal
from tillfeed.operators.joins import non_null_mask
from tillfeed.scratch import materialize

NUM_ID_BUCKETS = 1_024
# Generated ids start above this offset, reserving the lower range for manually assigned ids.
GENERATED_ID_OFFSET = 10**12
# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for an order-independent checksum: a row count and two hash sums."""
    mask = non_null_mask(columns)
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), mask, *columns).cast("decimal(28,0)")).alias(seed)
        for seed in ("first_hash", "second_hash")
    ]
    return [F.count("*").alias("n_rows"), *hash_sums]


def max_id(table_df: DataFrame, id_column: str) -> Column:
    """Return the table's maximum id as a scalar subquery, floored at 0 (the "unknown" id)."""
    return table_df.agg(F.greatest(F.max(id_column), F.lit(0))).scalar()


def generated_id_floor(table_df: DataFrame, id_column: str) -> Column:
    """Return the exclusive lower bound for ids generated for new dimension rows."""
    return F.greatest(max_id(table_df, id_column), F.lit(GENERATED_ID_OFFSET))


def with_surrogate_ids(
    df: DataFrame, natural_key: Sequence[str], table_df: DataFrame, id_column: str
) -> DataFrame:
    """Assign unique ids above the table's ``generated_id_floor`` to rows with unique natural keys.

    Keys are hashed into buckets that are numbered independently and then interleaved. Ids have gaps
    but depend only on the keys, so a retried task assigns the same ones.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(NUM_ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
    )
    numbered_df = df.withColumn(
        id_column, (row_number - 1) * NUM_ID_BUCKETS + bucket + 1
    )
    return numbered_df.withColumn(
        id_column, F.col(id_column) + generated_id_floor(table_df, id_column)
    )


def with_sequential_ids(
    df: DataFrame, order_by: Sequence[str], table_df: DataFrame, id_column: str
) -> DataFrame:
    """Assign consecutive ids after the table's maximum id, sorted by a unique ``order_by`` key."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(id_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_column, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_index = F.col(id_column).bitwiseAND((1 << _ROW_BITS) - 1)
    row_number = typed_literal(list(offsets), "array<bigint>")[partition_id] + row_index
    return sorted_df.withColumn(id_column, row_number + max_id(table_df, id_column))
