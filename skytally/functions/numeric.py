"""Column expressions for ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, rint, try_divide, try_multiply

# Floating-point sums vary in their last digits depending on row order, so rankings compare rounded values.
COMPARISON_DECIMALS = 9
_RELIABLE_DECIMALS = 11


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def rounded_sort_key(value: Column | str) -> Column:
    """Return a sort key that treats values equal to ``COMPARISON_DECIMALS`` decimal places as ties."""
    return rint(try_multiply(value, lit(10.0**COMPARISON_DECIMALS)))


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even for display, treating values within floating-point error of a midpoint as that midpoint."""
    return bround(F.round(value, _RELIABLE_DECIMALS), decimals)
