"""Ratios and aggregates whose results do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, rint, try_divide, when

from bazaarlens.functions import as_column

_MILLION = 1e6


def percentage(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """Return ``100 * part / total`` for integer inputs, or null if ``total`` is 0.

    Rounds half away from zero. Scaling before dividing prevents floating-point error from
    rounding an exact tie, such as 1.005, down.
    """
    return F.round(try_divide(as_column(part) * 100.0, as_column(total)), places)


def decimal_mean(value: Column | str) -> Column:
    """Return the unrounded mean of a group of decimal values stored as doubles.

    Values with up to six decimal places are scaled to integers before summing, so 3.7, 4.1 and
    4.2 average to exactly 4 in any order and compare correctly against a threshold.
    """
    value = as_column(value)
    scaled = value * _MILLION
    millionths = when(rint(scaled) / _MILLION == value, rint(scaled)).otherwise(scaled)
    return try_divide(F.sum(millionths), F.count(value) * _MILLION)


def rounded_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """Return ``total / count`` for small values, rounded half away from zero.

    The inner rounding removes floating-point summation error, which would otherwise decide ties.
    """
    return F.round(F.round(try_divide(total, count), 11), places)


def rounded_mean(value: Column | str, places: int = 2) -> Column:
    """Return the group mean of small values such as scores or days, rounded half away from zero."""
    return rounded_ratio(F.sum(value), F.count(value), places)


def first_non_null(value: Column | str, order_by: Column | str) -> Column:
    """Return the first non-null ``value`` in a group, in ascending ``order_by`` order."""
    value = as_column(value)
    return min_by(value, when(value.isNotNull(), as_column(order_by)))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))
