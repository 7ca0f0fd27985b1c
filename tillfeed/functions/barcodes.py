"""Join keys for the barcode formats that feeds may use for a product."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TIER = 1
MATCH_TIERS = (1, 2, 3, 4, 5)
# These tiers normalize the feed's barcode to an integer string before comparing it.
NUMERIC_TIERS = (4, 5)
UPC_LENGTH = 12


def as_whole_number(barcode: Column) -> Column:
    """Drop the fractional part and leading zeros to handle spreadsheet-formatted barcodes.

    String operations keep the result exact at any length. Non-numeric values are unchanged.
    """
    is_number = barcode.rlike(r"\A(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z")
    digits = F.regexp_extract(F.concat(F.lit("0"), barcode), r"\A0*([0-9]+)", 1)
    return F.when(is_number, digits).otherwise(barcode)


def strip_check_digit(barcode: Column) -> Column:
    return F.left(barcode, F.length(barcode) - 1)


def tier_keys(barcode: Column) -> Column:
    """Return a known barcode's join key for each tier as an array of ``(match_tier, match_key)``."""
    without_check_digit = strip_check_digit(barcode)
    keys_by_tier = {
        1: barcode,
        2: F.right(without_check_digit, F.lit(UPC_LENGTH)),
        3: F.right(barcode, F.lit(UPC_LENGTH)),
        4: without_check_digit,
        5: as_whole_number(barcode),
    }
    return F.array(
        *(
            F.struct(F.lit(tier).alias("match_tier"), key.alias("match_key"))
            for tier, key in keys_by_tier.items()
        )
    )
