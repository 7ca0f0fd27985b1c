"""Text normalization. *Strip* removes surrounding Unicode whitespace, *trim* only spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_ASCII_SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _ASCII_SPACES + _UNICODE_SPACES))
UNKNOWN = "UNKNOWN"


def stripped(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def non_blank(text: Column | str) -> Column:
    """Strip whitespace and convert blank strings to null."""
    return non_empty(stripped(text))


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def normalize_name(text: Column | str) -> Column:
    """Strip and uppercase a name from a feed for comparison and storage."""
    return F.upper(stripped(text))


def trimmed_key(text: Column | str) -> Column:
    """Trim and uppercase a name for comparison during the warehouse load."""
    return F.upper(F.trim(text))


def name_join_key(text: Column | str) -> Column:
    """Like ``normalize_name``, but return null for blank text so it never matches in a join."""
    return F.upper(non_blank(text))


def report_label(text: Column | str) -> Column:
    """Normalize a name for grouping in reports, mapping null and blank names to ``UNKNOWN``."""
    return F.coalesce(name_join_key(text), F.lit(UNKNOWN))


def contains_any(text: Column, substrings: Column) -> Column:
    """Check whether the text contains any literal substring from an array column."""
    return F.exists(substrings, lambda substring: text.contains(substring))


def words(text: Column | str) -> Column:
    """Tokenize text into uppercase alphanumeric words, preserving order."""
    return F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def word_set(text: Column | str) -> Column:
    """Return the distinct ``words``, sorted so that equal sets compare equal as arrays."""
    return F.sort_array(F.array_distinct(words(text)))


def split_store_label(label: Column, delimiter: str = "-") -> tuple[Column, Column]:
    """The code and the town of a label like ``12 - Winston-Salem``; the town may be ''."""
    store_code = F.substring_index(label, delimiter, 1)
    city = F.substr(label, F.length(store_code) + len(delimiter) + 1)
    return stripped(store_code), stripped(city)


def zip_digits(postal_code: Column | str) -> Column:
    """Extract the first five digits of a postal code, ignoring non-digits, without padding."""
    return F.substring(F.regexp_replace(postal_code, "[^0-9]+", ""), 1, 5)


def normalize_zip(postal_code: Column | str) -> Column:
    """Like ``zip_digits``, but return null for blank input."""
    return F.when(stripped(postal_code) != "", zip_digits(postal_code))
