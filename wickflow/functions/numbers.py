"""Arithmetic on doubles that may be null, NaN or infinite."""

import functools
import math
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return functools.reduce(operator.or_, conditions)


def all_finite(*col_names: str) -> Column:
    """Check whether every named column holds a finite number."""
    return all_of(F.abs(col_name) < math.inf for col_name in col_names)


def is_missing(col_name: str) -> Column:
    """Check whether the column is null or NaN."""
    return F.isnull(col_name) | F.isnan(col_name)


def less_than(left: Column, right: Column) -> Column:
    """Return ``left < right``, or false if either is NaN. Spark itself orders NaN above every number."""
    return (left < right) & ~F.isnan(right)


def ratio_or_zero(value: Column, baseline: Column) -> Column:
    """Return ``value / baseline`` if the baseline is positive, otherwise 0."""
    return F.when(baseline > 0, value / baseline).otherwise(0.0)


def simple_return(start_price: Column, end_price: Column) -> Column:
    """Return the relative price change if ``start_price`` is positive, otherwise null."""
    return F.when(start_price > 0, end_price / start_price - 1)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to a range. NaN and null map to the upper bound."""
    return F.greatest(F.lit(lower), F.least(value, F.lit(upper)))
