"""Streaming byte-level BPE encoder and decoder whose memory use is independent of text length."""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillfeed.llm.arrays import flatten_strings

CHUNK_CHARS = 1 << 16
CHUNK_IDS = 1 << 16
_NO_MERGE_RANK = 1 << 30
_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_WORD_CHARS = 32
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data required for encoding and decoding."""

    # Lookup tables from token id to bytes, and from single byte to token id.
    tokens: list[bytes]
    byte_ids: list[int]
    # The (left, right, merged) token ids of each merge, in priority order.
    merges: list[tuple[int, int, int]]
    special_ids: dict[str, int]
    # The regex that splits text into words, and a faster variant for BMP text (below U+10000).
    pattern: str
    basic_pattern: str
    lookahead: int


def compute_lookahead_bytes(
    merges: Sequence[tuple[int, int, int]], tokens: Sequence[bytes]
) -> int:
    """Return the maximum number of trailing bytes whose tokens can change as more input arrives.

    New input only affects earlier tokens through a chain of merges: a merge gains or loses its
    right token, which consumes or frees its left token, which affects a later merge one token
    further left, and so on. Ranks increase along a chain, so one pass over the merges finds the
    longest (based on Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). This
    requires every token to be created before it is used in a merge.
    """
    # Per token, how many bytes a change may have propagated left on reaching the token's start.
    distances = [0] * len(tokens)
    used_ids = set()
    for left, right, merged in merges:
        if merged in used_ids:
            raise ValueError(
                "the merge list uses a token before the last merge that makes it"
            )
        used_ids.update((left, right))
        distances[left] = max(distances[left], distances[right] + len(tokens[left]))
        distances[merged] = max(distances[merged], distances[left])
    return max(distances, default=0)


class Encoder:
    """Streaming encoder that emits each token as soon as further input cannot change it.

    Token ids are emitted as bytes, packed as unsigned 32-bit integers.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks = {(a, b): rank for rank, (a, b, _) in enumerate(vocabulary.merges)}
        self._merged = [merged for _, _, merged in vocabulary.merges]
        self._split = re.compile(vocabulary.pattern).findall
        self._split_basic = re.compile(vocabulary.basic_pattern).findall
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._cache: dict[str, bytes] = {}
        # Buffered text whose tokens may still change. Its first ``_emitted`` bytes are already encoded.
        self.pending = ""
        self._emitted = 0

    def encode(self, text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[bytes]:
        """Yield the token ids of a complete text, mapping special token strings to their ids."""
        start = 0
        for match in self._specials.finditer(text):
            yield from self._encode_between(text, start, match.start(), chunk_chars)
            yield array("I", [self._vocabulary.special_ids[match[0]]]).tobytes()
            start = match.end()
        yield from self._encode_between(text, start, len(text), chunk_chars)

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume the next chunk of ordinary text and return the ids that have become stable."""
        text = self.pending + chunk
        words = (self._split if _NON_BMP_PATTERN.search(text) else self._split_basic)(
            text
        )
        # The last word may be incomplete, and a short one may still join the previous one (``'ll``).
        num_pending = 0 if final or not words else 1 if len(words[-1]) > 2 else 2
        num_complete = max(len(words) - num_pending, 0)
        self.pending = "".join(words[num_complete:])
        ids = self._whole_words(words[:num_complete])
        return ids + self._stable_part() if num_pending == 1 else ids

    def _encode_between(
        self, text: str, start: int, end: int, step: int
    ) -> Iterator[bytes]:
        for offset in range(start, end, step):
            yield self.feed(
                text[offset : min(offset + step, end)], final=offset + step >= end
            )

    def _whole_words(self, words: list[str]) -> bytes:
        remainder_ids = b""
        if words and self._emitted:
            remainder_ids = array(
                "I", self._merge(words.pop(0).encode()[self._emitted :])
            ).tobytes()
            self._emitted = 0
        get_cached = self._cache.get
        return remainder_ids + b"".join(
            [get_cached(word) or self._new_word(word) for word in words]
        )

    def _new_word(self, word: str) -> bytes:
        ids = array("I", self._merge(word.encode())).tobytes()
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            if len(self._cache) >= _MAX_CACHED_WORDS:
                self._cache.clear()
            self._cache[word] = ids
        return ids

    def _stable_part(self) -> bytes:
        """Emit the tokens of an incomplete word that further input cannot change."""
        # The last character may be whitespace that belongs to the next word.
        data = self.pending[:-1].encode()
        ids, offset = self._advance(data, self._emitted)
        consumed = data[:offset].decode(errors="ignore")
        self.pending, self._emitted = self.pending[len(consumed) :], offset - len(
            consumed.encode()
        )
        return array("I", ids).tobytes()

    def _advance(self, data: bytes, offset: int) -> tuple[list[int], int]:
        """Slide a window over a word from ``offset``; return the stable ids and their end offset."""
        # Always buffer a few characters so that the remainder still matches as a single word.
        margin = max(self._vocabulary.lookahead, 16)
        tokens = self._vocabulary.tokens
        ids = []
        window_size = 2 * margin
        while len(data) - offset >= window_size:
            start = offset
            stable_end = offset + window_size - margin
            for token in self._apply_merges(data[start : start + window_size]):
                if offset + len(tokens[token]) > stable_end:
                    break
                ids.append(token)
                offset += len(tokens[token])
            window_size = 2 * margin if offset > start else 2 * window_size
        return ids, offset

    def _merge(self, data: bytes) -> list[int]:
        """Return the token ids of a complete word."""
        if len(data) <= self._vocabulary.lookahead:
            return self._apply_merges(data)
        ids, offset = self._advance(data, 0)
        return ids + self._apply_merges(data[offset:])

    def _apply_merges(self, window: bytes) -> list[int]:
        get_rank = self._ranks.get
        merged_ids = self._merged
        byte_ids = self._vocabulary.byte_ids
        ids = [byte_ids[byte] for byte in window]
        ranks = [get_rank(pair, _NO_MERGE_RANK) for pair in zip(ids, ids[1:])]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE_RANK:
            index = ranks.index(min_rank)
            ids[index] = token = merged_ids[min_rank]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], token), _NO_MERGE_RANK)
            if index < len(ranks):
                ranks[index] = get_rank((token, ids[index + 1]), _NO_MERGE_RANK)
        return ids


class Decoder:
    """Streaming decoder that buffers only the bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array(vocabulary.tokens, pa.large_binary())
        self.pending = b""

    def decode(self, ids: np.ndarray, chunk_ids: int = CHUNK_IDS) -> Iterator[str]:
        for start in range(0, len(ids), chunk_ids):
            yield self.feed(
                ids[start : start + chunk_ids], final=start + chunk_ids >= len(ids)
            )

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Return newly completed characters. Unknown ids are skipped; invalid bytes give U+FFFD."""
        data, _ = flatten_strings(
            self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        )
        data = self.pending + data.tobytes()
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self.pending = data[consumed:]
        return text
