"""Exact arithmetic on counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(14,2)"
HUNDREDTH = Decimal("0.01")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def percent(part: Column, whole: Column, precision: int = 8) -> Column:
    """Return 100 * part / whole to two decimal places, or null unless `whole` is positive.

    Rounds half away from zero, using integer division to avoid intermediate rounding errors.
    """
    rounding_offset = F.when(part < 0, -whole).otherwise(whole)
    basis_points = F.call_function(
        "div", part.cast("bigint") * 20000 + rounding_offset, whole * 2
    )
    percentage = basis_points.cast("decimal(20,0)") * F.lit(HUNDREDTH)
    return F.when(whole > 0, percentage).cast(f"decimal({precision},2)")


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from the previous count, or null if that count is null or 0."""
    return percent(current - previous, previous, precision=18)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
