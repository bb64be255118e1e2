"""Row filters shared by the analyses.

Each is a ``where`` on raw columns, so Catalyst can push it into the Parquet
scan when the column comes straight from the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def before_cutoff(df: DataFrame, cutoff: int, ts: str = "block_ts") -> DataFrame:
    """Rows strictly before an instant (raw epoch comparison)."""
    return df.where(F.col(ts) < cutoff)


def from_cutoff(df: DataFrame, cutoff: int, ts: str = "block_ts") -> DataFrame:
    """Rows at or after an instant (raw epoch comparison)."""
    return df.where(F.col(ts) >= cutoff)


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Drop zero, negative and NULL measures."""
    return df.where(F.col(col) > 0)


def keep_nonzero(df: DataFrame, col: str) -> DataFrame:
    """Drop zero and NULL measures; negatives stay."""
    return df.where(F.col(col) != 0)


def filter_category(df: DataFrame, category: str, col: str = "category") -> DataFrame:
    """Exact, case-sensitive match (blanks count)."""
    return df.where(F.col(col) == category)


def drop_unparsed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of the parsed fields an analysis needs is NULL."""
    return df.dropna(subset=list(cols))


def drop_header(df: DataFrame, first: Column, token: str) -> DataFrame:
    """Drop header lines wherever they occur (first field equal to the token)."""
    return df.where(first != token)


def filter_field_count(df: DataFrame, n: int, fields: str = "fields") -> DataFrame:
    """Keep lines with exactly ``n`` comma-separated fields."""
    return df.where(F.size(fields) == n)


def nonzero_totals(df: DataFrame, total: str = "total_value") -> DataFrame:
    """Drop groups whose total is zero (a HAVING clause); negatives stay."""
    return df.where(F.col(total) != 0)
