"""Remove passages that already occur in an earlier document, using suffix arrays.

Searching every shard of a corpus against every other shard is quadratic, so text is first
partitioned into buckets by content, which puts identical windows in the same bucket. Each bucket is
then split into shards in document order. Each shard gets a suffix array, whose common prefixes
identify duplicates within the shard, and is merged with the preceding shards by binary search to
find duplicates across shards. Matching always compares bytes; hashes are used only for routing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    flatten_strings,
    mix,
    iter_batch_slices,
    expand_run_indices,
)
from tillfeed.llm.corpus import (
    KEY,
    join_results,
    document_key,
    apply_session_defaults,
    stored,
    text_or_empty,
    with_struct_fields,
)
from tillfeed.llm.passage_routing import PassageRouter
from tillfeed.llm.suffix_array import MergedShards, find_distinct_windows

# Hot anchors are estimated from a 1-in-N sample of documents, and the list sent to tasks is capped.
_HOT_SAMPLE = 64
_MAX_HOT_ANCHORS = 1 << 20
# An anchor is hot if it has more than one piece per this many bytes of the target bucket size.
_BYTES_PER_HOT_PIECE = 128
# With more buckets than this, each task processes several buckets sequentially.
_MAX_TASKS = 1 << 17
# Fixed-width columns of a serialized block. The bytes of its pieces are stored after them.
_BLOCK_COLUMNS = {
    "bucket": "<u4",
    "rank": "<i8",
    "tie": "<i8",
    "start": "<i4",
    "anchor_at": "<u2",
    "copied": "<u2",
    "length": "<u2",
}


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 50,
    bucket_bytes: int = 4 << 20,
    shard_bytes: int = 1 << 19,
    fan_out: int = 1 << 13,
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte window that also occurs in an earlier document.

    Adds ``removed``, the maximal removed spans as ``start`` and ``end`` offsets into the UTF-8
    text, and ``kept``, the remaining bytes. ``kept`` is binary because a span may end
    mid-character. Windows are matched against the original input and never cross document
    boundaries. Repeats within a text, or between rows with the same ``doc_id``, are not removed.
    Null ids sort last. Null, empty and short texts have nothing removed.

    A task processes the pieces from about ``bucket_bytes`` of input at a time and indexes
    ``shard_bytes`` of them at once. Each shuffle splits text up to ``fan_out`` ways, so by default
    a second shuffle is added above 32 GiB and a third above 256 TiB. These three tuning parameters
    do not affect the result.
    """
    if not 8 <= width <= 10_000:
        raise ValueError("width must be between 8 and 10,000 bytes")
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    texts_df = apply_session_defaults(docs).select(
        *document_key(), text_or_empty().cast("binary").alias("text")
    )
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    hot_anchors = _find_hot_anchors(
        texts_df, width, bucket_bytes / _BYTES_PER_HOT_PIECE
    )

    def split_and_bucket(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for pieces in _route_pieces(batch, width, hot_anchors):
            yield _replace(
                pieces, bucket=pieces["route"].to_numpy() % np.uint64(n_buckets)
            )

    def search_bucket(blocks: pa.Table) -> pa.Table:
        return _find_duplicate_spans(
            _unpack_blocks(blocks), PassageRouter(width), shard_bytes
        )

    first_stride, *remaining_strides = _compute_shuffle_strides(n_buckets, fan_out)
    blocks_df = _shuffle_pieces(texts_df, split_and_bucket, n_buckets, first_stride)
    for stride in remaining_strides:
        blocks_df = _shuffle_pieces(
            blocks_df, lambda batch: [_unpack_blocks(batch)], n_buckets, stride
        )
    spans_df = stored(
        blocks_df.groupBy("task", "first").applyInArrow(
            search_bucket, "rank long, tie long, span long"
        )
    )
    doc_spans_df = spans_df.groupBy(*KEY).agg(F.collect_set("span").alias("spans"))
    joined_df = join_results(
        docs, document_key(), doc_spans_df, lambda row: {"removed": row["spans"]}
    )
    result_struct = _remove_spans(text_or_empty().cast("binary"), F.col("removed"))
    return with_struct_fields(joined_df, result_struct, "removed", "kept")


def _find_hot_anchors(
    texts_df: DataFrame, width: int, piece_threshold: float
) -> np.ndarray:
    """Estimate from a sample which anchors are frequent enough to skew a bucket on their own."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces in PassageRouter(width).pieces(batch["text"]):
                anchors, counts = np.unique(
                    pieces["route"].to_numpy(), return_counts=True
                )
                yield pa.record_batch(
                    {"anchor": anchors.view(np.int64), "pieces": counts}
                )

    hot_anchors_df = (
        texts_df.filter(F.xxhash64(*KEY) % _HOT_SAMPLE == 0)
        .mapInArrow(count_anchors, "anchor long, pieces long")
        .groupBy("anchor")
        .agg(F.sum("pieces").alias("pieces"))
        .filter(F.col("pieces") > max(piece_threshold / _HOT_SAMPLE, 1))
        .orderBy(F.desc("pieces"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    return hot_anchors_df.toArrow()["anchor"].to_numpy().view(np.uint64)


def _route_pieces(
    docs: pa.RecordBatch, width: int, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces of a document batch, splitting those of ``hot`` anchors into single windows.

    A window's route depends only on its content, so ``hot`` affects load balance but not results.
    """
    for raw_pieces in PassageRouter(width).pieces(docs["text"]):
        pieces = _combine_duplicate_pieces(_with_document_key(raw_pieces, docs))
        is_hot = np.isin(pieces["route"], hot) & (pieces["copied"].to_numpy() == 0)
        yield pieces.filter(~is_hot) if is_hot.any() else pieces
        hot_pieces = pieces.filter(is_hot)
        for windows in PassageRouter(width, singly=True).pieces(hot_pieces["piece"]):
            start = pc.add(windows["start"], hot_pieces["start"].take(windows["row"]))
            yield _combine_duplicate_pieces(
                _replace(_with_document_key(windows, hot_pieces), start=start)
            )


def _replace(batch: pa.RecordBatch, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def _with_document_key(
    pieces: pa.RecordBatch, parent_rows: pa.RecordBatch
) -> pa.RecordBatch:
    return _replace(
        pieces, **{name: parent_rows[name].take(pieces["row"]) for name in KEY}
    )


def _combine_duplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Combine identical pieces map-side so that a frequent passage does not skew a bucket.

    Only pieces with the lowest rank keep their bytes. The rest record their length in ``copied``.
    """
    ranks = pieces["rank"].to_numpy()
    content_ids = pieces["piece"].dictionary_encode().indices.to_numpy()
    min_ranks = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, content_ids, ranks)
    is_duplicate = ranks > min_ranks[content_ids]
    return _replace(
        pieces,
        copied=pc.binary_length(pieces["piece"]).to_numpy() * is_duplicate,
        piece=pc.if_else(is_duplicate, b"", pieces["piece"]),
        route=np.where(is_duplicate, mix(ranks.view(np.uint64)), pieces["route"]),
    )


def _compute_shuffle_strides(n_buckets: int, fan_out: int) -> list[int]:
    """Return the number of consecutive buckets per block for each shuffle, ending with 1.

    Shuffling a batch directly to millions of buckets would put each piece in its own block.
    """
    n_shuffles = next(n for n in range(1, n_buckets + 1) if fan_out**n >= n_buckets)
    branching_factor = min(math.ceil(n_buckets ** (1 / n_shuffles)), fan_out)
    return [branching_factor**power for power in reversed(range(n_shuffles))]


def _shuffle_pieces(
    rows: DataFrame,
    extract_pieces: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    n_buckets: int,
    stride: int,
) -> DataFrame:
    """Shuffle pieces in blocks of ``stride`` buckets, each to the ``task`` of one of its buckets.

    The source partition id determines which one, so a retried task routes every piece identically.
    """
    n_tasks = min(n_buckets, _MAX_TASKS)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_salt = np.uint64(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for pieces in extract_pieces(batch):
                blocks = _pack_blocks(pieces, stride)
                first_bucket = blocks["first"].to_numpy().view(np.uint64)
                target_bucket = first_bucket + mix(
                    partition_salt | first_bucket
                ) % np.minimum(n_buckets - first_bucket, stride)
                yield _replace(
                    blocks, task=(target_bucket * n_tasks // n_buckets).astype(np.int32)
                )

    blocks_df = rows.mapInArrow(
        pack_partition, "first long, pieces long, block binary, task int"
    )
    return blocks_df.repartitionById(n_tasks, "task")


def _pack_blocks(pieces: pa.RecordBatch, stride: int) -> pa.RecordBatch:
    """Serialize pieces into one compressed block per ``stride`` buckets, not one row per piece.

    ``first`` is the first bucket in each block's range.
    """
    block_ids = pieces["bucket"].to_numpy() // stride
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    pieces, block_ids = pieces.take(order), block_ids[order].astype(np.int64)
    data, offsets = flatten_strings(pieces["piece"])
    pieces = _replace(pieces, length=np.diff(offsets))
    columns = [
        pieces[name].to_numpy().astype(dtype) for name, dtype in _BLOCK_COLUMNS.items()
    ]

    compressor = zstandard.ZstdCompressor(level=3)
    block_bounds = np.append(np.flatnonzero(run_start_mask(block_ids)), len(block_ids))
    blocks = []
    for start, end in zip(block_bounds, block_bounds[1:]):
        buffers = [
            *(column[start:end] for column in columns),
            data[offsets[start] : offsets[end]],
        ]
        blocks.append(b"".join(compressor.compress(buffer) for buffer in buffers))
    arrays = [
        block_ids[block_bounds[:-1]] * stride,
        np.diff(block_bounds),
        pa.array(blocks, pa.binary()),
    ]
    return pa.record_batch(arrays, ["first", "pieces", "block"])


def _unpack_blocks(blocks: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    decompressor = zstandard.ZstdDecompressor()
    column_buffers = {name: bytearray() for name in _BLOCK_COLUMNS}
    data = bytearray()
    for n_pieces, block in zip(blocks["pieces"].to_pylist(), blocks["block"]):
        payload = memoryview(
            decompressor.decompressobj(read_across_frames=True).decompress(block)
        )
        for name, dtype in _BLOCK_COLUMNS.items():
            n_bytes = n_pieces * np.dtype(dtype).itemsize
            column_buffers[name] += payload[:n_bytes]
            payload = payload[n_bytes:]
        data += payload
    columns = {
        name: np.frombuffer(column_buffers[name], dtype)
        for name, dtype in _BLOCK_COLUMNS.items()
    }
    offsets = lengths_to_offsets(columns.pop("length"))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return pa.record_batch({**columns, "piece": pieces})


def _filter_candidate_pieces(
    pieces: pa.RecordBatch, router: PassageRouter
) -> pa.RecordBatch:
    """Return the pieces whose anchor occurs under more than one rank, sorted by rank.

    No other piece can contain a duplicate.
    """
    anchors = router.anchors(pieces["piece"], pieces["anchor_at"].to_numpy())
    order = np.argsort(anchors)
    ranks = pieces["rank"].to_numpy()[order]
    run_starts = np.flatnonzero(run_start_mask(anchors[order]))
    has_multiple_ranks = np.minimum.reduceat(ranks, run_starts) < np.maximum.reduceat(
        ranks, run_starts
    )
    is_candidate = np.repeat(has_multiple_ranks, np.diff(run_starts, append=len(order)))
    return pieces.take(order[is_candidate][np.argsort(ranks[is_candidate])])


def _find_duplicate_spans(
    pieces: pa.RecordBatch, router: PassageRouter, shard_bytes: int
) -> pa.Table:
    """Return the spans in one bucket that duplicate text from a document of lower rank."""
    is_duplicate = pieces["copied"].to_numpy() > 0
    duplicates = pieces.filter(is_duplicate)
    pieces = _filter_candidate_pieces(pieces.filter(~is_duplicate), router)
    span_batches = [_to_document_spans(duplicates, 0, duplicates["copied"].to_numpy())]

    # Index identical pieces only once, under their lowest rank.
    encoded = pieces["piece"].dictionary_encode()
    order = np.argsort(encoded.indices, kind="stable")
    pieces = pieces.take(order)
    content_ids = encoded.indices.to_numpy()[order]
    content_ranks = pieces["rank"].to_numpy()[run_start_mask(content_ids)]
    merged_shards = MergedShards(router.width)
    for shard in iter_batch_slices(encoded.dictionary, shard_bytes, rows=len(pieces)):
        data, offsets = flatten_strings(encoded.dictionary[shard])
        positions, run_starts, windows = find_distinct_windows(
            data, offsets, router.width
        )
        ranks = np.repeat(content_ranks[shard], np.diff(offsets))[positions]
        min_ranks = merged_shards.merge(windows, np.minimum.reduceat(ranks, run_starts))

        min_rank_by_position = np.full(len(data), np.iinfo(np.int64).max)
        min_rank_by_position[positions] = np.repeat(
            min_ranks, np.diff(run_starts, append=len(ranks))
        )
        start, end = content_ids.searchsorted([shard.start, shard.stop])
        piece_offsets = offsets[content_ids[start:end] - shard.start]
        span_batches.append(
            _find_shard_duplicate_spans(
                pieces[start:end], piece_offsets, min_rank_by_position, router.width
            )
        )
    return pa.Table.from_batches(span_batches)


def _find_shard_duplicate_spans(
    pieces: pa.RecordBatch,
    offsets: np.ndarray,
    min_rank_by_position: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Return duplicate spans in a shard's pieces at ``offsets``, given each window's lowest rank."""
    # The position after a piece's last window is never a duplicate, so runs never cross pieces.
    piece_indices, positions = expand_run_indices(
        pc.binary_length(pieces["piece"]).to_numpy() - width + 2
    )
    is_duplicate = pieces["rank"].to_numpy().take(
        piece_indices
    ) > min_rank_by_position.take(offsets.take(piece_indices) + positions)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    return _to_document_spans(
        pieces.take(piece_indices[run_starts]),
        positions[run_starts],
        positions[run_ends] + width - 1,
    )


def _to_document_spans(
    pieces: pa.RecordBatch, start: np.ndarray | int, end: np.ndarray
) -> pa.RecordBatch:
    """Convert piece-relative spans to document offsets, packed as ``start << 32 | end``."""
    offset = pieces["start"].to_numpy().astype(np.int64)
    return _replace(pieces.select(KEY), span=(offset + start) << 32 | (offset + end))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return a struct of the packed ``spans`` merged into maximal runs and the remaining text."""

    @F.arrow_udf("struct<removed: array<struct<start: long, end: long>>, kept: binary>")
    def remove_spans_udf(texts: pa.Array, packed_spans: pa.Array) -> pa.Array:
        output_texts = texts.to_pylist()
        span_counts = np.zeros(len(output_texts), np.int64)
        merged_spans = [np.empty((2, 0), np.int64)]
        for row in np.flatnonzero(packed_spans.is_valid()):
            sorted_spans = np.sort(packed_spans[row].values.to_numpy())
            starts = sorted_spans >> 32
            max_ends = np.maximum.accumulate(sorted_spans & 0xFFFFFFFF)
            has_gap = starts[1:] > max_ends[:-1]
            starts = starts[np.append(True, has_gap)]
            ends = max_ends[np.append(has_gap, True)]
            retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), None])
            output_texts[row] = b"".join(
                output_texts[row][start:end] for start, end in retained_ranges
            )
            span_counts[row] = len(starts)
            merged_spans.append(np.stack([starts, ends]))
        removed_spans = pa.StructArray.from_arrays(
            list(np.hstack(merged_spans)), ["start", "end"]
        )
        fields = [
            to_list_array(removed_spans, lengths_to_offsets(span_counts)),
            pa.array(output_texts, pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["removed", "kept"])

    return remove_spans_udf(text, spans)
