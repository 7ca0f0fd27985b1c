"""Text quality statistics, computed with native Spark expressions and without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.corpus import (
    WORD,
    with_derived_columns,
    temp_column_name,
    text_or_empty,
)

# Columns that rules can filter on. Each is rounded to three digits to keep its histogram small.
MEASURES = (
    "word_count",
    "mean_word_chars",
    "symbol_share",
    "capital_share",
    "digit_share",
    "exclamation_share",
    "repeat_word_share",
    "dup_line_share",
)
_WINDOW_WORDS = 3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``MEASURES`` columns and the following counts, all 0 for null or blank text.

    - ``n_words``: tokens delimited by ASCII whitespace.
    - ``word_chars``: code points in those tokens.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    docs = with_derived_columns(docs, lines, _line_statistics)

    words_col = temp_column_name()
    windows_col = temp_column_name()
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.array_join(words_col, "")),
        "n_symbols": _count_chars(text, "#*$%&|<>"),
        "n_repeat_words": _count_repeated_words(F.col(windows_col)),
    }
    counts_df = (
        docs.withColumn(words_col, F.regexp_extract_all(text, F.lit(WORD), 0))
        .withColumn(windows_col, _sorted_windows(F.col(words_col)))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop(words_col, windows_col)
    )
    char_counts = F.array(
        *(_count_chars(text, char_class) for char_class in (r"\p{Lu}", "0-9", "!?"))
    )
    return with_derived_columns(counts_df, char_counts, _measure_columns)


def _measure_columns(others: Column) -> dict[str, Column]:
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    n_symbols = F.col("n_symbols")
    n_capitals, n_digits, n_exclamations = (others[i] for i in range(3))
    # Exclude symbols, digits and "!?" from word length. They have their own measures, and
    # counting them here would make one quality problem look like another.
    plain_chars = word_chars - n_symbols - n_digits - n_exclamations
    return {
        "word_count": _round_significant(n_words),
        "mean_word_chars": _round_significant(
            _safe_ratio(plain_chars, n_words, digits=1)
        ),
        "symbol_share": _safe_ratio(n_symbols, word_chars),
        "capital_share": _safe_ratio(n_capitals, word_chars),
        "digit_share": _safe_ratio(n_digits, word_chars),
        "exclamation_share": _safe_ratio(n_exclamations, word_chars),
        "repeat_word_share": _safe_ratio(F.col("n_repeat_words"), n_words),
    }


def _line_statistics(lines: Column) -> dict[str, Column]:
    n_duplicates = (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
    return {
        "n_dup_lines": n_duplicates,
        "dup_line_share": _safe_ratio(n_duplicates, F.size(lines)),
    }


def _count_chars(text: Column, character_class: str) -> Column:
    matches = F.regexp_extract_all(text, F.lit(f"[{character_class}]+"), 0)
    return F.length(F.array_join(matches, ""))


def _safe_ratio(numerator: Column, denominator: Column, digits: int = 3) -> Column:
    return F.coalesce(F.round(F.try_divide(numerator, denominator), digits), F.lit(0.0))


def _round_significant(value: Column) -> Column:
    """Round to three significant digits, regardless of magnitude."""
    return F.format_string("%.2e", value.cast("double")).cast("double")


def _sorted_windows(words: Column) -> Column:
    """Return sliding windows as structs of words and position, sorted so duplicates are adjacent."""
    n_windows = F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    shifted = [F.slice(words, 1 + offset, n_windows) for offset in range(_WINDOW_WORDS)]
    return F.sort_array(
        F.arrays_zip(*shifted, F.slice(F.sequence(F.lit(0), n_windows), 1, n_windows))
    )


def _count_repeated_words(windows: Column) -> Column:
    def positions_if_equal(left: Column, right: Column) -> Column:
        is_equal = F.lit(True)
        for offset in reversed(range(_WINDOW_WORDS)):
            is_equal &= left[str(offset)] == right[str(offset)]
        starts = [window[str(_WINDOW_WORDS)] for window in (left, right)]
        return F.when(
            is_equal,
            F.array(*(start + i for start in starts for i in range(_WINDOW_WORDS))),
        )

    repeated_positions = F.zip_with(
        windows, F.slice(windows, 2, F.size(windows)), positions_if_equal
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(repeated_positions))))
