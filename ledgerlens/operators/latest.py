"""Pick one row per key by an ordering, as a partial/final aggregate.

``max``/``max_by`` over a struct keeps whole rows without a window: each
task reduces its own rows per key before the shuffle, so a key repeated many
times (a hot address, a re-exported block) costs one row per task on the
wire.  Struct comparison puts NULL fields lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_value(value: Column | str, order: Column | str) -> Column:
    """Value of ``value`` on the row with the greatest ``order`` (NULL kept)."""
    return F.max_by(value, order)


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               count_col: str | None = None, lowest: bool = False) -> DataFrame:
    """One row per key: the row whose ``order`` struct is greatest.

    With ``lowest`` the smallest wins instead.  ``count_col`` adds the
    number of input rows of the key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    agg = (F.min if lowest else F.max)(packed).alias("_row")
    aggs = [agg]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in df.columns
                                       if c not in keys]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def one_row_per_key(df: DataFrame, key: str, order: Sequence[str],
                    count_col: str | None = None) -> DataFrame:
    """``latest_row`` for a single key, keeping the input column order."""
    out = latest_row(df, [key], order, count_col)
    cols = df.columns + ([count_col] if count_col else [])
    return out.select(*cols)
