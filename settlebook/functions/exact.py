"""Decimal arithmetic for money and durations, free of floating-point error."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when
from pyspark.sql.types import DecimalType

from settlebook.functions import ColumnOrName, as_column
from settlebook.model import MONEY, MONEY_TOTAL, SECONDS

CENT = Decimal("0.01")
MICROSECOND = Decimal("0.000001")


def money_sum(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Return the exact sum of amounts matching an optional condition, or 0 if there are none."""
    filtered = amount if condition is None else when(condition, as_column(amount))
    return coalesce(F.sum(filtered), lit(0)).cast(MONEY_TOTAL)


def count_sum(count: ColumnOrName, condition: Column | None = None) -> Column:
    """Return the sum of partial counts matching an optional condition, or 0 if there are none."""
    filtered = count if condition is None else when(condition, as_column(count))
    return coalesce(F.sum(filtered), lit(0))


def wide_sum(int_col: Column) -> Column:
    """Sum integers, such as microseconds, as decimals to avoid 64-bit overflow."""
    return F.sum(int_col.cast(DecimalType(20, 0)))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a decimal amount to integer cents."""
    return (as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return (as_column(cents) * lit(CENT)).cast(MONEY)


def exact_seconds(micros: Column) -> Column:
    """Convert integer microseconds to decimal seconds."""
    return (micros.cast(DecimalType(30, 0)) * lit(MICROSECOND)).cast(SECONDS)


def rounded_ratio(
    numerator: ColumnOrName, divisor: ColumnOrName, result_type: DecimalType
) -> Column:
    """Return the exact quotient rounded half away from zero; null unless the divisor is positive.

    Decimal division already rounds its result, and double rounding can be off by one in the last
    place. Integer division ensures the result is rounded only once.
    """
    numerator = as_column(numerator).cast(DecimalType(38, 6))
    divisor = as_column(divisor).cast(DecimalType(36, 0))
    unscaled = call_function(
        "div", F.abs(numerator) * (2 * 10**result_type.scale) + divisor, divisor * 2
    )
    signed = unscaled * when(numerator < 0, -1).otherwise(1)
    return when(divisor > 0, signed * lit(Decimal(1).scaleb(-result_type.scale))).cast(
        result_type
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return rounded_ratio(as_column(part) * 100, total, DecimalType(5, 2))


def mean_of(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the unrounded mean from a sum and a count; return null if the count is 0."""
    return try_divide(as_column(total).cast("double"), as_column(count))
