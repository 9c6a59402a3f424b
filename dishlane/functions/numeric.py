"""Arithmetic and aggregate expressions that follow the library's null-handling conventions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on summation order, so they are rounded to these decimal places before comparison.
MONEY_DECIMALS = 6
SCORE_DECIMALS = 9


def quantized_sort_key(value: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    """Return a sort key that treats values equal to ``decimals`` places as ties. Much cheaper than ``round``."""
    return F.rint(F.try_multiply(value, F.lit(10.0**decimals)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def label_ranges(value: Column, upper_bounds: Sequence[tuple[float, str]]) -> Column:
    """Return the label of the first bin whose upper bound is at least ``value``, or null if none matches."""
    return F.coalesce(*[F.when(value <= bound, label) for bound, label in upper_bounds])


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values in a group, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def mean_or_zero(value: Column | str) -> Column:
    """Return the mean of the non-null values in a group, or 0 if there are none."""
    return F.coalesce(F.avg(value), F.lit(0.0))


def stddev_or_zero(value: Column | str) -> Column:
    """Return the sample standard deviation of a group, or 0 if it has fewer than two non-null values."""
    return F.coalesce(F.stddev_samp(value), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)
