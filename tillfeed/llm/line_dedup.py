"""Remove near-duplicate lines using a deletion-neighbourhood join.

A *variant* of a line has ``max_edits`` gaps, each marking a deleted character or a position where
another line may have an extra one. Two lines share a variant if and only if their edit distance is
at most ``max_edits`` (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries",
2007). All lines that share a variant are therefore near-duplicates of each other, so it is enough
to compare each with the earliest line in the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.llm.arrays import GOLDEN_RATIO_64, mix
from tillfeed.llm.corpus import (
    KEY,
    join_results,
    bind,
    digest,
    document_key,
    apply_session_defaults,
    get_shuffle_partitions,
    stored,
    text_or_empty,
)

_WHITESPACE_CHARS = " \t\r\x0b\x0c"
# Marks a gap in an array of code points; outside the Unicode range.
_GAP_SENTINEL = 0x110000
_KEYS_PER_BATCH = 1 << 18


def remove_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line within ``max_edits`` character edits of an earlier line of the input.

    Replaces ``text`` and adds ``n_lines`` and ``n_removed``. Lines are split on ``\\n``, trimmed
    for comparison, and ordered by ``doc_id`` and position. Duplicates are removed both within and
    across documents. Blank lines are always kept and never match; there is no minimum line length.

    A null text stays null and has no lines. Duplicate rows count as one document and get the same
    result; different texts with the same id are ordered by a hash. Each candidate line of n
    characters generates about (2n) ** max_edits keys, so ``max_edits > 1`` only suits short lines.
    """
    if max_edits < 0:
        raise ValueError("max_edits must be at least 0")
    lines = _explode_lines(apply_session_defaults(docs))
    occurrences = stored(
        lines.select("place", "digest", _segment_keys(max_edits).alias("segments"))
    )
    first_occurrences = stored(
        occurrences.groupBy("digest", "segments").agg(F.min("place").alias("first"))
    )

    duplicates = (
        occurrences.join(first_occurrences, "digest")
        .filter(F.col("place") > F.col("first"))
        .select("place")
    )
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(
                _find_candidate_lines(docs, first_occurrences), max_edits
            )
        )
    line_numbers = F.sort_array(F.collect_set("number")).alias("numbers")
    duplicates_by_doc = stored(
        duplicates.select("place.*").groupBy(*KEY).agg(line_numbers)
    )
    return join_results(
        docs, document_key(), duplicates_by_doc, _build_deduplicated_columns
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position, length and digest."""
    texts = docs.select(*document_key(), "text")
    numbered_lines = texts.select(
        *KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = _with_line_positions(numbered_lines).filter(F.col("line") != "")
    return lines.withColumns(
        {"size": F.length("line"), "digest": digest(F.col("line"))}
    )


def _with_line_positions(numbered_lines: DataFrame) -> DataFrame:
    """Select each line's position in the corpus as ``place`` and its trimmed text as ``line``."""
    position = F.struct(*KEY, "number")
    return numbered_lines.select(
        position.alias("place"), F.btrim("line", F.lit(_WHITESPACE_CHARS)).alias("line")
    )


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that any two lines with a common variant share at least one key.

    By the pigeonhole principle, splitting a variant into ``max_edits + 1`` segments leaves at least
    one without a gap. That segment appears in the line, shifted by the number of preceding gaps
    that are insertions rather than deletions.
    """
    keys = []
    n_segments = max_edits + 1
    for n_insertions in range(n_segments):
        length = F.col("size").cast("long") + n_insertions
        for segment in range(n_segments):
            start, end = (
                (length * boundary / n_segments).cast("int")
                for boundary in (segment, segment + 1)
            )
            shifts = (
                [0]
                if segment == 0
                else [n_insertions] if segment == max_edits else range(n_insertions + 1)
            )
            keys += [
                F.xxhash64(
                    length,
                    F.lit(segment),
                    F.substring("line", start - shift + 1, end - start),
                )
                for shift in shifts
            ]
    return F.array(*keys)


def _find_candidate_lines(docs: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return the distinct lines that share a segment key; no other line can share a variant."""
    keys = first_occurrences.select(
        F.explode("segments").alias("key"), F.col("first").alias("place")
    )
    shared_keys = stored(
        keys.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    candidate_positions = keys.join(shared_keys, "key").select("place.*")
    candidates_by_doc = stored(
        candidate_positions.groupBy(*KEY).agg(F.collect_set("number").alias("numbers"))
    )
    texts = docs.select(*document_key(), "text").join(candidates_by_doc, list(KEY))

    def select_candidates(lines: Column) -> Column:
        return F.transform("numbers", lambda i: F.struct(i, lines[i]))

    pairs = F.inline(bind(F.split("text", "\n"), select_candidates))
    numbered_lines = texts.select(*KEY, pairs.alias("number", "line"))
    return stored(_with_line_positions(numbered_lines).distinct())


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of distinct lines within ``max_edits`` edits of an earlier line."""

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, keys in _iter_variant_batches(
                batch["line"].to_pylist(), max_edits
            ):
                yield pa.record_batch(
                    {"variant": keys, "place": batch["place"].take(row_indices)}
                )

    @F.arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(lines.to_pylist(), others.to_pylist())
        return pa.array(
            [is_within_edit_distance(line, other, max_edits) for line, other in pairs],
            pa.bool_(),
        )

    variants = candidates.repartition(
        get_shuffle_partitions(candidates), "place"
    ).mapInArrow(
        generate_variants,
        "variant long, place struct<rank: long, tie: long, number: int>",
    )
    # Distinct lines fill a gap with different characters, so alphabet size bounds each window.
    first_position = F.min("place").over(Window.partitionBy("variant"))
    pairs = (
        variants.select("place", first_position.alias("first"))
        .filter("place > first")
        .distinct()
    )
    line_pairs = pairs.join(candidates, "place").join(
        candidates.toDF("first", "other"), "first"
    )
    return line_pairs.filter(is_near_duplicate("line", "other")).select("place")


def _iter_variant_batches(
    lines: list[str], max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and variant keys in batches of bounded size."""
    row_indices, keys, n_keys = [], [], 0
    for row_index, line in enumerate(lines):
        for chunk in variant_keys(
            np.frombuffer(line.encode("utf-32-le"), np.uint32), max_edits
        ):
            row_indices.append(np.full(len(chunk), row_index))
            keys.append(chunk.view(np.int64))
            n_keys += len(chunk)
            if n_keys >= _KEYS_PER_BATCH:
                yield np.concatenate(row_indices), np.concatenate(keys)
                row_indices, keys, n_keys = [], [], 0
    if keys:
        yield np.concatenate(row_indices), np.concatenate(keys)


def variant_keys(
    code_points: np.ndarray, max_edits: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield hashes covering all variants of ``code_points`` with gaps at or after ``start``."""
    if max_edits > 1:
        for gap_start in range(start, len(code_points) + 1):
            for gap_end in range(gap_start, min(gap_start + 1, len(code_points)) + 1):
                variant = np.concatenate(
                    [code_points[:gap_start], [_GAP_SENTINEL], code_points[gap_end:]]
                )
                yield from variant_keys(variant, max_edits - 1, gap_start)
        return
    # The hash is a sum over positions, so prefix sums give the hashes of all variants at once.
    code_points = code_points.astype(np.uint64)
    position_salts = (
        np.arange(1, len(code_points) + 2, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    prefix_sums = np.cumulative_sum(
        mix(code_points + position_salts[:-1]), include_initial=True
    )
    shifted_sums = np.cumulative_sum(
        mix(code_points + position_salts[1:]), include_initial=True
    )
    prefix_with_gap = prefix_sums + mix(position_salts + np.uint64(_GAP_SENTINEL))
    yield prefix_with_gap[:-1] + (prefix_sums[-1] - prefix_sums[1:])
    yield prefix_with_gap + (shifted_sums[-1] - shifted_sums)


def is_within_edit_distance(line: str, other: str, max_edits: int) -> bool:
    """Check that the Levenshtein distance is at most ``max_edits``, in time linear in length."""
    if max_edits == 0 or abs(len(line) - len(other)) > max_edits:
        return line == other
    min_len = min(len(line), len(other))
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(line, other)) if a != b), min_len
    )
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            line[prefix_len + a :], other[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def _build_deduplicated_columns(found: Column) -> dict[str, Column]:
    lines = F.split("text", "\n")
    removed_indices = found["numbers"]
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    retained_lines = bind(
        lines, lambda all_lines: F.transform(retained_indices, lambda i: all_lines[i])
    )
    return {
        "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_lines": F.when(text_or_empty() == "", 0)
        .otherwise(F.size(lines))
        .cast("long"),
        "n_removed": F.coalesce(F.array_size(removed_indices), F.lit(0)).cast("long"),
    }
