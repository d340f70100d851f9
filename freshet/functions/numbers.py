"""Numeric cleaning, parsing and rounding. Missing values are always represented as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"(?U:\A\s*+)([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)(?U:\s*+\z)"
)
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and +/-infinity with null."""
    return F.when(is_finite(value), value)


def clip(value: Column, low: float, high: float | None = None) -> Column:
    """Clip ``value`` to the bounds. Return null for null, NaN, or +infinity with no ``high``."""
    clipped = F.when(value <= low, float(low))
    if high is None:
        return clipped.when(value < math.inf, value)
    return clipped.when(value <= high, value).when(value <= math.inf, float(high))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round half to even, and scale back.

    This avoids the decimal arithmetic of ``bround``. Adding zero turns -0.0 into 0.0.
    """
    scale = 10.0**decimals
    rounded = F.rint(value * scale) / scale + 0.0
    return F.when(F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD, rounded).otherwise(value)


def parse_count(text: Column) -> Column:
    """Parse manually entered text as a count, truncating any fractional part.

    Return 0 for anything that is not a plain decimal number, is negative, or overflows an int.
    """
    number = F.nullif(F.regexp_extract(text, _DECIMAL_PATTERN, 1), F.lit("")).cast(
        "double"
    )
    return F.greatest(number.try_cast("int"), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 where the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_probability(value: Column) -> Column:
    """Check whether ``value`` is in [0, 1]. Return false for NaN."""
    return value.between(0.0, 1.0)
