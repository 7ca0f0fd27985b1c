"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. The difference between the two compressed
sizes, per byte of text, is calibrated into a probability by isotonic regression. Noise and purely
repetitive text benefit from neither dictionary, so both show no difference and score alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.arrays import logistic
from tillfeed.llm.corpus import apply_session_defaults, text_or_empty
from tillfeed.llm.labels import sample_per_class, log_odds, limit_bytes_per_label

# Compress in blocks, since a long text's own history quickly outweighs the dictionary.
_BLOCK_BYTES = 512
_COMPRESSION_LEVEL = 3
# Use short segments so that dictionaries contain many words and few sentences.
_SEGMENT_BYTES = 16
# Minimum dictionary size to train. Below this there is not enough training text.
_MIN_TRAINING_BYTES = 4096


@dataclass(frozen=True)
class CompressionModel:
    # The dictionaries for bad and good text, in that order.
    dictionaries: tuple[bytes, bytes]
    # Calibration curve: ascending ``compressed_size_differences`` values and the log odds of good
    # text at each, linearly interpolated in between.
    differences: np.ndarray
    logits: np.ndarray


def train_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = 4000,
    training_bytes: int = 4 << 20,
    dictionary_bytes: int = 256 << 10,
) -> CompressionModel:
    """Train on at most ``sample_per_label`` documents for each label, 1 (good) and 0 (bad).

    Whole texts from half of the sample are collected, up to ``training_bytes`` per label, to train
    the dictionaries. The other half is compressed on the executors for calibration. Null and
    conflicting labels are ignored. If either label has no examples, every text is scored with the
    smoothed fraction of good documents.
    """
    sample, prior = sample_per_class(docs, labels, sample_per_label)
    is_calibration = F.col("draw") % 2 == 0
    texts_by_label = _group_texts_by_label(
        limit_bytes_per_label(sample.filter(~is_calibration), training_bytes)
    )
    dictionaries = tuple(
        _build_dictionary(texts, dictionary_bytes) for texts in texts_by_label
    )
    calibration_df = sample.filter(is_calibration).select(
        _size_difference_column(F.col("text"), dictionaries), "label"
    )
    examples = np.array(calibration_df.collect()).reshape(-1, 2)
    is_good = examples[:, 1]
    if len(set(is_good)) < 2:
        return CompressionModel(dictionaries, np.zeros(1), np.array([prior]))
    differences, logits = _isotonic_fit(examples[:, 0], is_good)
    prior_correction = prior - log_odds(is_good.sum(), len(is_good) - is_good.sum())
    return CompressionModel(dictionaries, differences, logits + prior_correction)


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add a ``score`` column with the probability that the whole text is good.

    Null, empty and very short texts show no size difference, so they score like noise or repetition.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        differences = compressed_size_differences(texts, model.dictionaries)
        return pa.array(
            logistic(np.interp(differences, model.differences, model.logits))
        )

    return apply_session_defaults(docs).withColumn(
        "score", predict_quality(text_or_empty())
    )


def compressed_size_differences(
    batch: pa.Array, dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return each text's compressed size with the bad dictionary minus that with the good one.

    The difference is divided by the text's length in bytes. Frame header overhead cancels out.
    """
    texts = batch.cast(pa.binary()).to_pylist()
    sizes = np.zeros((2, len(texts)))
    for row, dictionary in zip(sizes, dictionaries):
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
            write_content_size=False,
            write_dict_id=False,
        ).compress
        row[:] = [
            sum(len(compress(block)) for block in _iter_blocks([text]))
            for text in texts
        ]
    return (sizes[0] - sizes[1]) / np.maximum([len(text) for text in texts], 1)


def _size_difference_column(text: Column, dictionaries: Sequence[bytes]) -> Column:
    @F.arrow_udf("double")
    def difference(texts: pa.Array) -> pa.Array:
        return pa.array(compressed_size_differences(texts, dictionaries))

    return difference(text)


def _iter_blocks(texts: Iterable[bytes]) -> Iterator[bytes]:
    for text in texts:
        yield from (
            text[start : start + _BLOCK_BYTES]
            for start in range(0, len(text), _BLOCK_BYTES)
        )


def _group_texts_by_label(sample: DataFrame) -> list[list[bytes]]:
    """Collect the bad and the good texts into two lists, each ordered by ``draw``."""
    rows = sorted(
        sample.select("draw", "label", F.col("text").cast("binary")).collect()
    )
    return [[bytes(row.text) for row in rows if row.label == label] for label in (0, 1)]


def _build_dictionary(texts: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary, or return the concatenated texts if there is too little data."""
    size = min(max_bytes, sum(map(len, texts)) // 4)
    if size < _MIN_TRAINING_BYTES:
        return b"".join(texts)
    blocks = list(_iter_blocks(texts))
    return zstandard.train_dictionary(
        size, blocks, k=_SEGMENT_BYTES, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _isotonic_fit(
    values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators; return pool means and log odds."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    counts = np.bincount(inverse)
    positives = np.bincount(inverse, labels)
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, positives, unique_values * counts]):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, positives, sums = np.array(pools).T
    return sums / counts, np.maximum.accumulate(
        np.log((positives + 0.5) / (counts - positives + 0.5))
    )
