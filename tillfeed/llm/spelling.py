"""Group rare spelling variants under a frequent word at edit distance 1.

Neighbours are found by composing the vocabulary's minimised acceptor with a one-edit transducer and
with the acceptor again. No task needs the full automaton: two words at edit distance 1 share either
their first or their second half, so they pass through a common state of the forward or the reversed
acceptor (Mihov and Schulz, "Fast approximate search in large dictionaries", 2004). These states are
the initial states of the composition and serve as the Spark partition key. A skewed state with too
many words is split recursively in the same way, so the size limit never drops a pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.arrays import lengths_to_offsets
from tillfeed.llm.automata import build_prefix_tree, minimise_prefix_tree
from tillfeed.llm.corpus import (
    apply_session_defaults,
    get_shuffle_partitions,
    stored,
    text_or_empty,
)
from tillfeed.llm.one_edit import find_one_edit_pairs

LETTER = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingSettings:
    # Short words are one edit from many others by chance, and words seen only once may be noise.
    min_chars: int = 7
    min_count: int = 2
    # Minimum ratio of a canonical form's count to its variant's count.
    form_ratio: int = 10
    # Approximate number of letters per acceptor. Does not affect results.
    partition_letters: int = 200_000

    def __post_init__(self) -> None:
        if self.min_chars < 1 or self.form_ratio <= 1:
            raise ValueError("min_chars must be at least 1, and form_ratio above 1")


def find_spelling_variants(
    docs: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Run ``group_variants`` on the output of ``extract_word_occurrences`` for ``docs``."""
    return group_variants(extract_word_occurrences(docs, settings.min_chars), settings)


def extract_word_occurrences(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of Latin-1 letters, lowercasing only A-Z.

    Null or empty texts yield no rows, long texts are not truncated, and duplicate rows are not
    deduplicated. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{LETTER}{{{min_chars},}}"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def group_variants(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return each distinct ``word`` meeting the length and count thresholds, with its count ``n``.

    ``n_near`` counts the words exactly one code point insertion, deletion or substitution away. The
    most frequent of those, with ties broken by code-point order, is the word's canonical ``form``
    if its count ``form_n`` is at least ``form_ratio`` times ``n``; otherwise both are null.
    ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Each input row counts as one occurrence. Null words and other columns are ignored, and empty
    input gives empty output.
    """
    counts = (
        apply_session_defaults(occurrences).groupBy("word").agg(F.count("*").alias("n"))
    )
    frequent_words = stored(counts.filter(F.col("n") >= settings.min_count))
    vocabulary = frequent_words.filter(F.length("word") >= settings.min_chars)

    top_neighbour = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    neighbours = (
        find_word_neighbours(vocabulary, settings.partition_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), top_neighbour.alias("best"))
    )
    form = F.when(
        F.col("best.near_n") >= settings.form_ratio * F.col("n"), F.col("best")
    )
    words = stored(
        vocabulary.join(neighbours, "word", "left").select(
            "word",
            form["near"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            form["near_n"].alias("form_n"),
        )
    )
    root = F.coalesce("root", "form", "word").alias("root")
    words_with_roots = words.join(_resolve_root_forms(words), "form", "left")
    return words_with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_word_neighbours(
    vocabulary: DataFrame, partition_letters: int = SpellingSettings.partition_letters
) -> DataFrame:
    """Return all word pairs at edit distance 1 as ``word``, ``near`` and ``near_n``.

    ``vocabulary`` must be a materialized table of distinct words with their count ``n``. A word has
    fewer than (2 * length + 1) * alphabet size neighbours.
    """
    entries, total_letters = _explode_initial_states(vocabulary, partition_letters)
    num_partitions = get_shuffle_partitions(vocabulary)
    partition_id = F.pmod(
        F.xxhash64("state"),
        F.lit(max(num_partitions, total_letters // partition_letters)),
    )
    pairs = (
        entries.withColumn("partition", partition_id.cast("int"))
        .repartitionById(num_partitions, "partition")
        .groupBy("partition")
        .applyInArrow(_accepted_pairs, "word string, near string, near_n long")
    )
    # Deduplicate: an insertion exactly in the middle matches on both halves, so it is found twice.
    return pairs.repartition(num_partitions, "word").distinct()


def _explode_initial_states(
    vocabulary: DataFrame, max_letters: int
) -> tuple[DataFrame, int]:
    """Return one row per word and ``state`` it may share with a neighbour, and the letter total.

    ``rest`` is the part of the word still unread at that state, and ``room`` is the length of that
    part in the shorter word of a pair. Once ``room`` is 1, the alphabet size bounds the number of
    words per state.
    """
    rest_length = F.length("rest")
    min_rest_length = F.col("room")
    entries = (
        vocabulary.select("word", "n", F.col("word").alias("rest"))
        .withColumn("room", F.explode(F.array(rest_length, rest_length - 1)))
        .withColumn("state", min_rest_length.cast("string"))
    )
    is_oversized = (F.col("letters") > max_letters) & (min_rest_length > 1)
    finalized_dfs, total_letters = [], 0
    while True:
        entries = entries.select("word", "n", F.inline(_halfway_states()))
        states = stored(
            entries.groupBy("state", "room")
            .agg(
                F.sum(rest_length + 1).alias("letters"),
                F.min(rest_length).alias("shortest"),
            )
            .filter(
                (F.col("shortest") == min_rest_length)
                & (F.col("letters") > min_rest_length + 1)
            )
        )
        entries_with_sizes = entries.join(states, ["state", "room"])
        finalized_dfs.append(
            entries_with_sizes.filter(~is_oversized).select(entries.columns)
        )
        letters_by_oversized = dict(
            states.groupBy(is_oversized).sum("letters").collect()
        )
        total_letters += letters_by_oversized.get(False, 0)
        if True not in letters_by_oversized:
            return reduce(DataFrame.union, finalized_dfs), total_letters
        entries = stored(
            entries_with_sizes.filter(is_oversized).select(entries.columns)
        )


def _halfway_states() -> Column:
    """Return the forward and backward states reached after consuming half of ``room``."""
    min_rest_length = F.col("room")
    suffix_length = F.shiftright("room", 1)

    def advance_state(direction: str, letters: Column, num_consumed: Column) -> Column:
        return F.struct(
            F.concat("state", F.lit(direction), F.left(letters, num_consumed)).alias(
                "state"
            ),
            F.substr(letters, num_consumed + 1).alias("rest"),
            (min_rest_length - num_consumed).alias("room"),
        )

    return F.array(
        advance_state(">", F.col("rest"), min_rest_length - suffix_length),
        advance_state("<", F.reverse("rest"), suffix_length),
    )


def _accepted_pairs(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by([("state", "ascending"), ("rest", "ascending")])
    state_ids = entries["state"].combine_chunks().dictionary_encode().indices.to_numpy()
    lengths = pc.utf8_length(entries["rest"]).to_numpy()
    code_points = np.frombuffer(
        "".join(entries["rest"].to_pylist()).encode("utf-32-le"), np.int32
    )
    tree, _ = build_prefix_tree(
        np.insert(code_points, lengths_to_offsets(lengths)[:-1], state_ids), lengths + 1
    )
    left, right = find_one_edit_pairs(minimise_prefix_tree(tree))
    # Skip pairs of two longer words: they also share a state in which they are the shorter words.
    is_shorter = lengths == entries["room"].to_numpy()
    has_shorter_word = is_shorter[left] | is_shorter[right]
    neighbours = entries.select(["word", "n"]).take(right[has_shorter_word])
    return pa.table(
        [entries["word"].take(left[has_shorter_word]), *neighbours.columns],
        ["word", "near", "near_n"],
    )


def _resolve_root_forms(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that has a form itself.

    Uses pointer jumping, so each self-join halves the chain length.
    """
    edges = words.dropna(subset="form").select("word", "form").toDF("form", "root")
    edges = stored(edges.join(words.select("form").distinct(), "form", "left_semi"))
    while True:
        two_hop_edges = stored(
            edges.join(edges.toDF("root", "further"), "root", "left")
        )
        if two_hop_edges.dropna(subset="further").isEmpty():
            return edges
        edges = two_hop_edges.select(
            "form", F.coalesce("further", "root").alias("root")
        )
