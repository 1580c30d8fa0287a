"""Percentage calculations and the two rounding modes used for published figures."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit, rint, try_divide, when

from grantloom.functions.text import as_column


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, divisor)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def growth_percent(previous: Column | str, current: Column | str) -> Column:
    """Return the percentage change between two counts, dividing by 1 if ``previous`` is 0."""
    previous = as_column(previous)
    current = as_column(current)
    return percent(current - previous, greatest(previous, lit(1)))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places by scaling, rounding half to even and scaling back."""
    scale = 10**decimals
    return rint(value * scale) / scale


def ratio_half_up(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two counts and round half up, using integer arithmetic to detect ties exactly."""
    scale = 10**decimals
    scaled = integer_divide(numerator * (2 * scale) + denominator, denominator * 2)
    return when(denominator > 0, scaled / scale)
