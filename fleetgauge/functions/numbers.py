"""Exact arithmetic on 64-bit counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, when

from fleetgauge.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    # Spark orders NaN above infinity, so these two comparisons exclude it too and can be pushed down to the scan.
    return (as_column(value) > float("-inf")) & (as_column(value) < float("inf"))


def to_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to decimal to avoid overflow and precision loss in sums and products."""
    return as_column(value).cast("decimal(19,0)")


def rounded_ratio(
    numerator: Column, denominator: Column | int, decimals: int
) -> Column:
    """Divide a ``to_decimal`` numerator by an integer, rounding half away from zero; null for a zero divisor.

    Floating-point division would round 1005 / 1000 to 1.00 instead of 1.01.
    """
    return F.round(try_divide(numerator, lit(denominator)), decimals).cast("double")


def truncated_ratio(numerator: ColumnOrName, denominator: Column | int) -> Column:
    """Return the integer quotient truncated toward zero, or null for a zero divisor."""
    divisor = lit(denominator)
    return call_function("div", as_column(numerator), when(divisor != 0, divisor))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, as_column(total))
