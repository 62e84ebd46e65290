"""Numerically safe arithmetic and statistics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def finite(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for a zero denominator and null if either is null."""
    is_zero_division = (denominator == 0) & numerator.isNotNull()
    return when(is_zero_division, 0.0).otherwise(try_divide(numerator, denominator))


def relative_change(new: Column, old: Column) -> Column:
    """Return `(new - old) / old`, or null if `old` is 0."""
    return try_divide(new - old, old)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to `[low, high]`, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def safe_sqrt(variance: Column) -> Column:
    """Return the square root of a variance, treating negatives from floating-point error as 0."""
    return sqrt(when(variance < 0, 0.0).otherwise(variance))


def varies(value: Column | str) -> Column:
    """Aggregate: check for more than one distinct value. Exact, unlike comparing variance to 0."""
    return F.max(value) > F.min(value)


def slope(y: Column | str, x: Column | str) -> Column:
    """Aggregate: return the least-squares slope of `y` on `x`, or null if `x` is constant."""
    return when(varies(x), try_divide(covar_pop(x, y), var_pop(x)))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: return the Pearson correlation, or null if either input is constant."""
    denom = stddev_pop(x) * stddev_pop(y)
    return when(
        varies(x) & varies(y), clamp(try_divide(covar_pop(x, y), denom), -1.0, 1.0)
    )
