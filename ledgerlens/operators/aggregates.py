"""Exact aggregates.

Amounts and prices are summed as ``decimal(38,0)`` so totals never
overflow 64 bits or lose digits, and means divide the exact sum by the
count only at the end.  Summing doubles would make results depend on the
order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Sum as ``decimal(38,0)``; NULL when the group has no value."""
    return F.sum(_col(c).cast(EXACT))


def exact_mean(c: Column | str) -> Column:
    """Exact sum divided by the number of non-NULL values, as a double."""
    c = _col(c)
    n = F.count(c)
    return F.when(n > 0, F.sum(c.cast(EXACT)).cast("double") / n)


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Grouped row count on one or more keys (partial count before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, key: str | Column, col: str, name: str = "total") -> DataFrame:
    """Exact grouped sum as ``decimal(38,0)``."""
    return df.groupBy(key).agg(exact_sum(col).alias(name))


def mean_by(df: DataFrame, key: str | Column, col: str, name: str = "mean") -> DataFrame:
    """Grouped exact mean (exact sum / count, as a double)."""
    return df.groupBy(key).agg(exact_mean(col).alias(name))
