"""Parse quantities and monetary amounts as doubles and cast them to warehouse decimal types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_REGEX = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

QUANTITY_TOTAL_TYPE = "decimal(28,2)"
MONEY_TOTAL_TYPE = "decimal(28,4)"


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so one test excludes both."""
    return F.abs(value) < float("inf")


def parse_number(text: Column) -> Column:
    """Parse a finite number, or return null. A plain cast would also accept ``1d`` and ``NaN``."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_REGEX) & is_finite(value), value)


def parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def coerce_measure(cell: Column) -> Column:
    """Parse a stripped cell as a number: 0 if non-numeric, null if the file lacks the column."""
    return F.when(cell.isNotNull(), F.coalesce(parse_number(cell), F.lit(0.0)))


def derive_units(sales: Column, unit_price: Column) -> Column:
    """Derive whole units at a fixed price, rounding half to even. Adding 0 normalizes -0.0."""
    return F.rint(sales / unit_price) + 0.0


def as_quantity(units: Column) -> Column:
    """Cast units to the fact table's quantity type, returning null on overflow."""
    return units.try_cast("decimal(18,2)")


def as_money(sales: Column) -> Column:
    """Cast sales to the fact table's monetary type, returning null on overflow."""
    return sales.try_cast("decimal(18,4)")


def sum_quantity(quantity: Column | str = "trans_qty") -> Column:
    """Sum a quantity column, treating nulls as 0."""
    return F.coalesce(F.sum(quantity), F.lit(0)).cast(QUANTITY_TOTAL_TYPE)


def sum_amount(amount: Column | str = "total_sales") -> Column:
    """Sum a monetary column, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division loses scale; return null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
