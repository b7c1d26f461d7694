"""Aggregates that treat a missing value the way the analysis does.

Spark's ``avg`` and ``stddev`` skip nulls.  The analysis wants a mean to be
missing as soon as one input is missing, unless it asks to skip them, and it
counts a missing value as one distinct value of its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values (and null) pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


# Decimal places kept when a mean is summed exactly (see ``exact_avg``).
EXACT_SCALE = 12


def exact_avg(c: str | Column, scale: int = EXACT_SCALE) -> Column:
    """Mean of the non-null values from an exact decimal sum, as a double.

    A double sum depends on the order its terms are added in, and so on how
    the rows are partitioned; equal means can then differ in the last bit and
    sort either way.  Each value is first rounded to ``scale`` decimal
    places, after which the sum is exact and equal means compare equal.
    """
    return F.avg(_col(c).cast(f"decimal(38,{scale})")).cast("double")


def strict_avg(c: str | Column) -> Column:
    """Mean that is null if any input row is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def strict_stddev(c: str | Column) -> Column:
    """Sample standard deviation, null for one row or any null input."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.stddev_samp(c))


def distinct_count_with_null(c: str | Column) -> Column:
    """Number of distinct values, where null counts as one value if present."""
    c = _col(c)
    return (F.count_distinct(c) + F.max(c.isNull().cast("long"))).cast("long")
