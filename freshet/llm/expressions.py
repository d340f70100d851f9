"""Column expression helpers for text operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark would otherwise re-evaluate it for every array element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an integer array; 0 must be the identity of ``combine``.

    The stride doubles on each pass, so an array of n elements costs O(n log n) rather than the
    O(n^2) of appending to the result one element at a time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, index: combine(value, element_or_zero(acc, index - stride)),
        )

    def scan_array(items: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), items, scan_step)

    return let(values, scan_array)


def element_or_zero(values: Column, index: Column) -> Column:
    """Return the element at a 0-based ``index``, or 0 if it is out of bounds."""
    return F.coalesce(F.get(values, index), F.lit(0))
