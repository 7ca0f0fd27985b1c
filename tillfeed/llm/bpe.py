"""Encode and decode text with a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillfeed.llm.arrays import to_list_array, lengths_to_offsets, flatten_strings
from tillfeed.llm.bpe_stream import (
    Decoder,
    Encoder,
    Vocabulary,
    compute_lookahead_bytes,
)
from tillfeed.llm.corpus import (
    apply_session_defaults,
    text_or_empty,
    with_struct_fields,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Byte-level pre-tokenization pattern, with placeholders for letters, numbers and whitespace.
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# The regex and a sample character for each of those character classes.
_CHAR_CLASSES = {"L": (r"\p{L}", "a"), "N": (r"\p{N}", "1"), "S": (r"\s", "\t")}
# Bytes that vocabulary files store as is. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_SPECIAL_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with each text's token ids. Null or empty texts give an empty list.

    No special tokens, padding or truncation are applied. Rows are independent, so no shuffle is
    needed, and task memory is constant apart from a row's text and ids.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        yield from (_to_id_lists(_encode(encoder, texts)) for texts in batches)

    return apply_session_defaults(docs).withColumn("ids", encode(text_or_empty()))


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, including special tokens.

    Null lists decode to empty strings, null and unknown ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        yield from (_decode(decoder, id_lists) for id_lists in batches)

    return apply_session_defaults(df).withColumn("decoded", decode("ids"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Apply ``encode_texts`` followed by ``decode_ids``, using one Python process per task.

    If ``packed`` is set, ``ids`` is a binary column of little-endian unsigned 32-bit integers, the
    format that trainers read.
    """

    @F.arrow_udf(
        f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: string>"
    )
    def encode_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for texts in batches:
            encoded = _encode(encoder, texts)
            id_lists = _to_id_lists(encoded)
            fields = [encoded if packed else id_lists, _decode(decoder, id_lists)]
            yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    return with_struct_fields(
        apply_session_defaults(docs), encode_decode(text_or_empty()), "ids", "decoded"
    )


def _encode(encoder: Encoder, texts: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(encoder.encode(text.as_py())) for text in texts], pa.binary()
    )


def _to_id_lists(encoded: pa.Array) -> pa.Array:
    data, offsets = flatten_strings(encoded)
    return to_list_array(data.view("<i4"), offsets // 4)


def _decode(decoder: Decoder, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    spans = pairwise(
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    )
    return pa.array(
        ["".join(decoder.decode(ids[start:end])) for start, end in spans], pa.string()
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE tokenizer's JSON file, by default the one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    spec = json.loads(Path(path).read_bytes())
    _validate_tokenizer_spec(spec)
    ids = spec["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

    unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(unprintable)}
    id_to_bytes = {
        token_id: bytes(char_to_byte[char] for char in token)
        for token, token_id in ids.items()
    }
    id_to_bytes |= {
        token_id: content.encode() for content, token_id in special_ids.items()
    }
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    return Vocabulary(
        tokens=tokens,
        byte_ids=[ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        merges=merges,
        special_ids=special_ids,
        pattern=_build_word_pattern(sys.maxunicode),
        basic_pattern=_build_word_pattern(0xFFFF),
        lookahead=compute_lookahead_bytes(merges, tokens),
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(model.get(option) for option in _MODEL_OPTIONS)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in _SPECIAL_OPTIONS
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_word_pattern(max_code_point: int) -> str:
    """Build the pre-tokenization regex, expanding character classes into code point ranges."""
    classes = {}
    for name in _CHAR_CLASSES:
        codes = [
            code for code in _get_class_code_points(name) if code <= max_code_point
        ]
        runs = [
            list(run)
            for _, run in groupby(enumerate(codes), lambda item: item[1] - item[0])
        ]
        classes[name] = "".join(
            f"\\U{run[0][1]:08x}-\\U{run[-1][1]:08x}" for run in runs
        )
    return _WORD_PATTERN.format(**classes)


@cache
def _get_class_code_points(name: str) -> list[int]:
    """Return the code points in a character class.

    Libraries follow different Unicode versions. For characters that are too new for Python, defer
    to the tokenizers library, since vocabularies are trained and used with it.
    """
    pattern, sample_char = _CHAR_CLASSES[name]
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [
        ord(char)
        for char in regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
        if unicodedata.category(char) != "Cn"
        or len(pre_tokenize(sample_char + char)) == 1
    ]
