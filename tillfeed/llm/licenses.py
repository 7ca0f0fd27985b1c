"""Detect license statements using an ordered list of signatures.

Each text is tokenized into lowercase words, and a keyword prefilter selects the signatures to run.
When detections overlap, the more specific one takes precedence: "general public license" is
suppressed inside "lesser general public license, version 2.1".
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillfeed.llm.corpus import (
    with_derived_columns,
    apply_session_defaults,
    text_or_empty,
)
from tillfeed.llm.license_signatures import SIGNATURES, Signature

# Every non-alphanumeric ASCII character is a word separator.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SCAN_DDL = (
    "n_words long, detections array<struct<signature: int, label: string, confidence: double, "
    "first_word: long, n_words: int, start: long, end: long, suppressed: boolean>>"
)


class SignatureMatch(NamedTuple):
    """A matched word range ``[start, end)`` and the index of the signature that matched it."""

    start: int
    end: int
    signature: int


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``score`` columns without a shuffle.

    ``detections`` lists every match in text order, with its ``signature`` index, ``label``,
    ``confidence``, word span (``first_word``, ``n_words``), code point range ``[start, end)``, and
    whether it was ``suppressed`` by another match. ``licenses`` holds the sorted distinct labels of
    the unsuppressed matches, and ``score`` is their highest confidence, or 0 if there are none.

    Null or empty texts have no words or detections, and long texts are not truncated. Ties between
    matches are broken by signature order, so duplicate rows get identical results.
    """
    schema = StructType.fromDDL(_SCAN_DDL)
    scanner = LicenseScanner(signatures)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(scanner.scan, texts.cast(pa.binary()).to_pylist()), arrow_type
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        unsuppressed = F.filter(
            result["detections"], lambda detection: ~detection["suppressed"]
        )
        return {
            "n_words": result["n_words"],
            "detections": result["detections"],
            "licenses": distinct_labels(unsuppressed["label"]),
            "score": F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)),
        }

    return with_derived_columns(
        apply_session_defaults(docs), scan(text_or_empty()), build_output_columns
    )


def distinct_labels(labels: Column) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(labels)))


class LicenseScanner:
    """Match text against compiled signatures, indexed by keyword."""

    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = signatures
        self._patterns = [
            re.compile(f" (?:{s.pattern})(?= )".encode()) for s in signatures
        ]
        self._gated = defaultdict(list)
        for index, signature in enumerate(signatures):
            for keyword in signature.keywords:
                self._gated[keyword.encode()].append(index)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and detections for UTF-8 encoded text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = sorted(self.matches(words))
        if not matches:
            return len(words), []
        spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
        unsuppressed = self.resolve(matches)
        detections = []
        for match in matches:
            signature = self._signatures[match.signature]
            metadata = match.signature, signature.label, signature.confidence
            word_span = match.start, match.end - match.start
            char_span = spans[match.start][0], spans[match.end - 1][1]
            detections.append(
                (*metadata, *word_span, *char_span, match not in unsuppressed)
            )
        return len(words), detections

    def matches(self, words: list[bytes]) -> Iterator[SignatureMatch]:
        """Yield the matches of all signatures that have a keyword in ``words``."""
        candidates = {
            i for word in self._keywords.intersection(words) for i in self._gated[word]
        }
        normalized_text = b" ".join([b"", *words, b""]) if candidates else b""
        for index in candidates:
            offset = word_index = 0
            for match in self._patterns[index].finditer(normalized_text):
                word_index += normalized_text.count(b" ", offset, match.start())
                offset = match.start()
                yield SignatureMatch(
                    word_index, word_index + match[0].count(b" "), index
                )

    def resolve(self, matches: list[SignatureMatch]) -> set[SignatureMatch]:
        """Resolve overlaps and return the unsuppressed matches.

        Matches are accepted greedily by priority, then length, then signature order. A match is
        suppressed if an accepted match contains it, or overlaps it and has higher priority.
        """

        def get_priority(match: SignatureMatch) -> int:
            return self._signatures[match.signature].priority

        def suppresses(other: SignatureMatch, match: SignatureMatch) -> bool:
            contains = other.start <= match.start and match.end <= other.end
            return contains or get_priority(other) > get_priority(match)

        accepted = set()
        accepted_by_word = defaultdict(list)
        for match in sorted(
            matches, key=lambda m: (-get_priority(m), m.start - m.end, m.signature)
        ):
            buckets = [
                accepted_by_word[word_index]
                for word_index in range(match.start, match.end)
            ]
            if not any(
                suppresses(other, match) for bucket in buckets for other in bucket
            ):
                accepted.add(match)
                for bucket in buckets:
                    bucket.append(match)
        return accepted
