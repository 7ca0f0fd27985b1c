"""Document fingerprints: bottom-k sketches of word shingles, in native Spark expressions.

A sketch is the ``k`` smallest distinct 64-bit hashes of a text's shingles, in ascending order
(Broder, "On the resemblance and containment of documents", 1997). A sketch with fewer than ``k``
hashes holds the full set, so its estimates are exact. All functions must be called with the ``k``
used to build the sketches, and treat a null sketch as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.llm.corpus import WORD, bind, temp_column_name, text_or_empty

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def with_fingerprints(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``sketch`` column computed over each full text, without a shuffle.

    Sketches are insensitive to case and whitespace type. A text with fewer than ``shingle_words``
    words forms a single shingle, and a null or blank text gets an empty sketch.
    """
    return docs.withColumn("sketch", sketch(text_or_empty(), k, shingle_words))


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    def hash_shingles(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words, F.lit(0))
        starts = F.slice(F.sequence(F.lit(0), last_start), 1, F.size(words))
        offsets = range(shingle_words)
        return F.transform(
            starts,
            lambda start: F.xxhash64(*(F.get(words, start + n) for n in offsets)),
        )

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)
    return _bottom_k(bind(words, hash_shingles), k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of both shingle sets.

    Merging the sketches of chunks that overlap by ``shingle_words - 1`` words gives the sketch of
    the full text.
    """
    return _bottom_k(F.concat(_hashes_or_empty(left), _hashes_or_empty(right)), k)


def merge_sketches_by_key(
    sketches_df: DataFrame, keys: list[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged ``sketch`` per group of ``keys`` (e.g. document or source), including nulls.

    Each task emits only its ``k`` smallest hashes per group, regardless of group size.
    """
    hash_col = temp_column_name()
    rank_col = temp_column_name()
    hashes_df = sketches_df.select(
        *keys, F.explode_outer("sketch").alias(hash_col)
    ).distinct()
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(hash_col))
    bottom_k_df = hashes_df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )
    return bottom_k_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(hash_col)).alias("sketch")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sketches. Returns 1 if both are empty."""
    intersection = F.array_intersect(_hashes_or_empty(left), _hashes_or_empty(right))
    return _overlap_fraction(merge(left, right, k), intersection)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Returns 1 for an empty ``query``. When ``reference`` has ``k`` hashes, only query hashes up to
    its largest can be compared; if there are none, the result is null.
    """
    kth_hash = F.get(reference, k - 1)
    comparable = bind(
        kth_hash,
        lambda cutoff: F.filter(
            _hashes_or_empty(query), lambda h: cutoff.isNull() | (h <= cutoff)
        ),
    )
    is_undefined = (F.size(comparable) == 0) & (F.size(_hashes_or_empty(query)) > 0)
    return F.when(
        ~is_undefined, _overlap_fraction(comparable, _hashes_or_empty(reference))
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    fraction = (F.get(hashes, k - 1).cast("double") + 2.0**63) / 2.0**64
    return F.coalesce(
        F.try_divide(F.lit(k - 1), fraction),
        F.size(_hashes_or_empty(hashes)).cast("double"),
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    digits = F.transform(
        _hashes_or_empty(hashes), lambda value: F.lpad(F.hex(value), 16, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _hashes_or_empty(hashes: Column) -> Column:
    return F.coalesce(hashes, F.array().cast("array<long>"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _overlap_fraction(sample: Column, reference: Column) -> Column:
    overlap_size = F.size(F.array_intersect(sample, reference))
    return F.coalesce(F.try_divide(overlap_size, F.size(sample)), F.lit(1.0))
