"""Extract product attributes and normalize them to the product dimension's format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillfeed.functions.text import non_blank, non_empty

# Unit suffixes that follow a number in a product description.
POUCH_UNITS = ("CT", "COUNT")
PACK_UNITS = ("PK", "PCK", "PACK")

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"


def normalize_strength(strength: Column | str) -> Column:
    """Normalize ``6mg`` to ``6 MILLIGRAM``. Other values, such as ``1.5mg``, are only stripped."""
    return F.regexp_replace(
        non_blank(strength), rf"(?i)\A([0-9]+){_WHITESPACE_PATTERN}MG\z", "$1 MILLIGRAM"
    )


def capitalize_flavour(flavour: Column | str) -> Column:
    """Convert a flavour to sentence case, e.g. ``COOL MINT`` to ``Cool mint``."""
    text = non_blank(flavour)
    return F.concat(F.upper(text.substr(1, 1)), F.lower(F.substr(text, F.lit(2))))


def extract_pouch_count(description: Column | str) -> Column:
    """Extract the pouch count, e.g. ``20CT`` as ``20 COUNT``, or null if there is none."""
    return F.concat(
        _extract_number_before_unit(description, POUCH_UNITS), F.lit(" COUNT")
    )


def extract_pack_count(description: Column | str) -> Column:
    """Extract the pack size, e.g. ``5PK`` as ``5 Pack``, defaulting to ``1 Pack``."""
    return F.concat(
        F.coalesce(_extract_number_before_unit(description, PACK_UNITS), F.lit("1")),
        F.lit(" Pack"),
    )


def _extract_number_before_unit(
    description: Column | str, units: tuple[str, ...]
) -> Column:
    pattern = rf"(?<![0-9])([0-9]++){_WHITESPACE_PATTERN}(?:{'|'.join(units)})(?![\p{{L}}0-9_])"
    return non_empty(F.regexp_extract(F.upper(description), pattern, 1))
