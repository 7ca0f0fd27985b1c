from __future__ import annotations

import hashlib
import os
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import generate_text
from tillfeed.llm import queries
from tillfeed.llm.bpe import (
    DEFAULT_TOKENIZER,
    decode_ids,
    encode_texts,
    load_vocabulary,
    round_trip,
)
from tillfeed.llm.bpe_stream import Decoder, Encoder, compute_lookahead_bytes

TEXT_FRAGMENTS = [
    "'",
    "ll",
    "'s",
    "r",
    "e",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "7",
    "²",
    "!",
    "é",
]
TEXT_FRAGMENTS += ["中", "😀", "𝐀", "՘", "the", "<|endoftext|>", "<|endoftext", "\x00"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return Decoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


def decode_token_ids(buffers) -> list[int]:
    return np.frombuffer(b"".join(buffers), np.uint32).tolist()


@settings(deadline=None, max_examples=1000)
@given(text=TEXTS, chunk=st.integers(1, 9))
def test_encode_matches_tokenizers_library_for_any_chunk_size(
    encoder, library, text, chunk
):
    assert (
        decode_token_ids(encoder.encode(text, chunk))
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "unit", ["a", " ", "\n", "-", "!'", "12", "中文😀"[:2], generate_text(1, 300)]
)
def test_long_word_is_streamed_with_bounded_buffer(vocabulary, encoder, library, unit):
    word = ((unit.replace(" ", "") or " ") * 9000)[:9000]
    text, buffers = f"x {word}s end", []
    for offset in range(0, len(text), 97):
        buffers.append(encoder.feed(text[offset : offset + 97]))
        assert len(encoder.pending.encode()) <= 2 * vocabulary.lookahead + 300
    buffers.append(encoder.feed("", final=True))
    assert (
        decode_token_ids(buffers)
        == decode_token_ids(encoder.encode(text))
        == library.encode(text).ids
    )


def test_lookahead_covers_chained_merges(vocabulary):
    # With merge order "de", "cd", "bc", "ab", appending "e" to "abcd" changes even the first token.
    tokens = [bytes([byte]) for byte in range(256)] + [b"de", b"cd", b"bc", b"ab"]
    merges = [(*tokens[merged_id], merged_id) for merged_id in range(256, 260)]
    toy_encoder = Encoder(
        replace(vocabulary, tokens=tokens, byte_ids=list(range(256)), merges=merges)
    )
    assert [
        decode_token_ids(toy_encoder.encode(text))[0] for text in ("abcd", "abcde")
    ] == [259, ord("a")]
    assert compute_lookahead_bytes(merges, tokens) == 4
    assert compute_lookahead_bytes(merges[::-1], tokens) == 1


@settings(deadline=None, max_examples=300)
@given(data=st.data())
def test_tokens_outside_lookahead_window_are_stable(vocabulary, data):
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    for _ in range(data.draw(st.integers(1, 8))):
        token_id_strategy = st.sampled_from([*b"abc", *range(256, len(tokens))])
        left = data.draw(token_id_strategy)
        right = data.draw(token_id_strategy)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    toy_encoder = Encoder(
        replace(vocabulary, tokens=tokens, byte_ids=list(range(256)), merges=merges)
    )
    prefix = data.draw(st.text("abc", max_size=40))
    suffix = data.draw(st.text("abc", max_size=9))
    ids = decode_token_ids(toy_encoder.encode(prefix))
    stable_bytes = len(prefix) - compute_lookahead_bytes(merges, tokens)
    n_stable = sum(
        end <= stable_bytes
        for end in accumulate(len(tokens[token_id]) for token_id in ids)
    )
    assert (
        decode_token_ids(toy_encoder.encode(prefix + suffix))[:n_stable]
        == ids[:n_stable]
    )


@settings(deadline=None, max_examples=300)
@given(
    ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300)), chunk=st.integers(1, 4)
)
def test_decode_matches_tokenizers_library(decoder, library, ids, chunk):
    text = "".join(decoder.decode(np.array(ids, np.int64), chunk))
    assert (
        text == library.decode(ids, skip_special_tokens=False) and not decoder.pending
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_query_digests_match_tokenizers_library(spark, corpus_dir, library):
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    expected = []
    for doc_id, text in zip(table["doc_id"], table["text"]):
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert (
        sorted(map(tuple, queries.token_round_trip(spark, corpus_dir).collect()))
        == expected
    )


def test_edge_case_rows(spark, on_odd_rows, vocabulary):
    rows = on_odd_rows(
        lambda docs: decode_ids(encode_texts(docs, vocabulary), vocabulary),
        ["ids", "decoded"],
    )
    assert all(row.decoded == (row.text or "") for row in rows.values())
    assert (
        on_odd_rows(lambda docs: round_trip(docs, vocabulary), ["ids", "decoded"])
        == rows
    )
    assert rows[1].ids == [] and rows[7].ids[-1] == 50256
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, 64, -1, 10**6],)], "ids array<int>"
    )
    assert [
        row.decoded for row in decode_ids(invalid_ids_df, vocabulary).collect()
    ] == ["", "a"]
