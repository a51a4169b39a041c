"""Exact arithmetic on counts whose products overflow 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.functions.clock import integer_divide

_DECIMAL_SCALE_FACTOR = 10**18


def to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that it can be multiplied by another without overflow or rounding."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)")


def exact_ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders ratios of positive counts exactly.

    The key holds the integer part and 36 decimal places, enough to distinguish any two ratios with
    denominators below 10^18. Doubles lose precision and produce ties at much smaller denominators.
    """
    scaled_remainder = to_decimal(numerator % denominator) * _DECIMAL_SCALE_FACTOR
    next_scaled_remainder = (
        to_decimal(scaled_remainder % denominator) * _DECIMAL_SCALE_FACTOR
    )
    return F.struct(
        integer_divide(numerator, denominator),
        integer_divide(scaled_remainder, denominator),
        integer_divide(next_scaled_remainder, denominator),
    )
