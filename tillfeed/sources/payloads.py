"""Filter rows with binary payloads by id, in a single scan and without copying the payloads.

The ids are broadcast to the scan as a bitmap of 64-bit words. If they are too numerous and sparse
for that, a Bloom filter with the same size limit is used instead. Its false positives are removed
by a later join, once the payloads have been replaced by their hashes or decoded values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.parallel import repartition_small_scan

# Maximum number of rows or filter words to collect and broadcast.
ROWS_PER_BROADCAST = 1_000_000

_WORD_BITS = 64
_BLOOM_BITS_PER_ID = 3
_PUSHED_RANGES = 32


@dataclass(frozen=True)
class IdFilter:
    """A bitmap or Bloom filter of integer ids that can be applied during a scan."""

    ids: DataFrame
    n_ids: int
    # True for an exact bitmap, false for a Bloom filter.
    is_exact: bool
    # One row per ``slot``, with its ``bits`` and the ``low`` and ``high`` bounds of its ids.
    words: pa.Table

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> IdFilter:
        """Build a filter from the ``key`` column, which may contain nulls and duplicates.

        ``rows`` should be cheap to read.
        """
        ids = rows.select(key).dropna()
        for is_exact in (True, False):
            slot, mask = _slot_and_mask(key, is_exact)
            words = ids.groupBy(slot).agg(
                F.bit_or(mask), F.min(key), F.max(key), F.count("*")
            )
            words = words.toDF("slot", "bits", "low", "high", "n")
            words = words.limit(ROWS_PER_BROADCAST + 1).toArrow()
            if len(words) <= ROWS_PER_BROADCAST:
                break
        return cls(
            ids, int(words["n"].to_numpy().sum()), is_exact, words.sort_by("low")
        )

    def sift(self, payloads: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may match. Call ``confirm`` to remove false positives.

        Id range predicates are pushed down to the scan, so reading a few new files stays cheap
        regardless of the size of the history, even if one of the ids is an outlier.
        """
        if not self.n_ids:
            return payloads.limit(0)
        words = self.words.select(["slot", "bits"]).rename_columns(["_slot", "_bits"])
        slot, mask = _slot_and_mask(key, self.is_exact)
        is_set = (slot == F.col("_slot")) & (F.col("_bits").bitwiseAND(mask) == mask)
        in_ranges = " OR ".join(
            f"{key} BETWEEN {low}L AND {high}L" for low, high in self._ranges()
        )
        return repartition_small_scan(payloads.filter(in_ranges), key).join(
            F.broadcast(payloads.sparkSession.createDataFrame(words)),
            is_set,
            "left_semi",
        )

    def confirm(self, rows: DataFrame) -> DataFrame:
        """Remove Bloom filter false positives from rows derived from the output of ``sift``."""
        if self.is_exact:
            return rows
        return rows.join(self.ids.hint("shuffle_hash"), self.ids.columns, "left_semi")

    def _ranges(self) -> list[tuple[int, int]]:
        """Return a bounded number of ranges that cover all ids and skip the widest gaps."""
        lows = self.words["low"].to_numpy()
        highs = np.maximum.accumulate(self.words["high"].to_numpy())
        gaps = lows[1:].astype(float) - highs[:-1]
        widest_idx = np.sort(np.argsort(-gaps)[: _PUSHED_RANGES - 1])
        split_idx = widest_idx[gaps[widest_idx] > _WORD_BITS]
        return list(
            zip(lows[np.append(0, split_idx + 1)], highs[np.append(split_idx, -1)])
        )


def join_payloads(rows: DataFrame, payloads: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to ``payloads`` on an integer ``key``.

    ``rows`` must be unique by ``key`` and cheap to read. Use this for steps that persist payloads
    and so cannot tolerate false positives. The matching payloads are shuffled, once, only if the
    ids do not fit in a bitmap or too many rows have non-null values besides the key.
    """
    id_filter = IdFilter.of(rows, key)
    matched = id_filter.confirm(id_filter.sift(payloads, key))
    non_key_cols = [name for name in rows.columns if name != key]
    if not non_key_cols:
        return matched
    details = rows.dropna("all", subset=non_key_cols)
    can_broadcast = (
        id_filter.n_ids <= ROWS_PER_BROADCAST or details.count() <= ROWS_PER_BROADCAST
    )
    return matched.join(
        details.hint("broadcast" if can_broadcast else "shuffle_hash"), key, "left"
    )


def _slot_and_mask(key: str, is_exact: bool) -> tuple[Column, Column]:
    """Return the word index (slot) for an id and the bitmask it sets in that word."""
    if is_exact:
        slot, bit_positions = f"shiftright({key}, 6)", [key]
    else:
        slot = f"pmod(xxhash64({key}), {ROWS_PER_BROADCAST})"
        bit_positions = [
            f"xxhash64({key}, {seed})" for seed in range(_BLOOM_BITS_PER_ID)
        ]
    mask = " | ".join(
        f"shiftleft(1L, int(pmod({pos}, {_WORD_BITS})))" for pos in bit_positions
    )
    return F.expr(slot), F.expr(mask)
