"""Comparisons and ratios that handle nulls and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if `condition` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def differs_or_null(left: str, right: str) -> Column:
    """Return 0 if both columns are non-null and equal, otherwise 1. Two nulls count as different."""
    return F.when(F.col(left) == F.col(right), 0).otherwise(1)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
