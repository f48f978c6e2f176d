"""Exact arithmetic and null defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a 32-bit integer; null if invalid."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half up to two decimals, or null if ``count`` is zero.

    Uses integer arithmetic on hundredths, since decimal division would cause double rounding
    and floating point would miss exact ties. ``total`` must not be negative.
    """
    hundredths = F.call_function(
        "div", total.cast("decimal(30,0)") * 200 + count, F.nullif(count * 2, F.lit(0))
    )
    return (hundredths.cast("decimal(18,0)") / 100).cast("decimal(18,2)")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient of ``dividend`` and ``divisor`` without using floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def or_false(condition: Column | str) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def or_zero(value: Column | str) -> Column:
    """Coalesce a null number to 0."""
    return F.coalesce(value, F.lit(0))
