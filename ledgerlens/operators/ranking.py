"""Deterministic rankings.

Ties always break by the key ascending (NULL first), so results never depend
on arrival order.  A global top-k becomes ``TakeOrderedAndProject`` (each
task keeps its own k best, one task merges them); a per-group top-k uses
``row_number`` under a filter, which Spark turns into a partial
``WindowGroupLimit`` below the shuffle so only k rows per group and task
move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The k rows with the largest measure, ties by keys ascending."""
    return df.orderBy(*_order(measure, keys)).limit(k)


def sort_desc(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Full descending sort by measure, ties by keys ascending."""
    return df.orderBy(*_order(measure, keys))


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str,
                    keys: Sequence[str], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by measure desc, keys asc."""
    w = Window.partitionBy(*group).orderBy(*_order(measure, keys))
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))
