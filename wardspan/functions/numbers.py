"""Numeric column expressions for rates, percentages and binning."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    isnan,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return when(~isnan(value), value)


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def row_sum(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(add, columns)


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def hourly_rate(count: Column, hours: Column) -> Column:
    """Return ``count`` per hour, or 0 if either input is null or ``hours`` is not positive."""
    return coalesce(when(hours > 0, try_divide(count, hours)), lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even to one decimal place."""
    return bround(try_divide(100.0 * part, total), 1)


def band(value: Column, upper_bounds: Mapping[str, float]) -> Column:
    """Return the first label whose upper bound is at least ``value``, preserving nulls."""
    return coalesce(
        *(when(value <= bound, label) for label, bound in upper_bounds.items())
    )


def seeded_uniform(*seeds: Column) -> Column:
    """Return a deterministic uniform value in [0, 1) by hashing ``seeds``.

    Unlike ``rand``, it doesn't depend on partitioning, so it is stable across reruns and task
    retries.
    """
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)
