"""Aggregate expressions with exact, documented semantics.

Spark's ``median``/``percentile`` keep one counter per distinct value of the
group and combine partial results map-side, so memory follows the number of
distinct values in a group, not its rows; a hot group is combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_median(col: Column) -> Column:
    """Middle value, or the mean of the two middle values for an even count (DOUBLE)."""
    return F.median(col).cast("double")


def nearest_rank(col_name: str, fraction: float) -> Column:
    """Smallest value v such that at least ``fraction`` of the values are at most v."""
    return F.expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY {col_name})")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as BIGINT."""
    return F.count_if(cond).cast("bigint")
