"""Joins from many rows to one row per key that frequent keys cannot slow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of the rows counts as frequent, so there
#: are never more than its inverse of them.
FREQUENT_SHARE = 1 / 1000


def lookup(left: DataFrame, right: DataFrame, key: str, rows: str, spread_by: str,
           how: str = "left", total: int | None = None) -> DataFrame:
    """Join ``left`` to ``right``, which has one row per ``key``.

    ``right[rows]`` tells how many rows of ``left`` have the key.  The at most
    1,000 frequent keys are broadcast and answered where their rows already
    are.  The other keys are joined by shuffle, and there the answered rows
    are dealt out by ``spread_by`` instead of by their key.  ``how`` is
    ``left`` or ``inner``; the column ``rows`` is not returned.  ``total`` is
    the number of ``left`` rows, where the caller knows it.  Give a ``right``
    that is cheap to read again, such as a checkpoint.
    """
    if total is None:
        total = right.agg(F.sum(rows)).first()[0] or 0
    values = [c for c in right.columns if c not in (key, rows)]
    answer = F.struct(F.lit(True).alias("found"), *values)
    frequent = right.where(F.col(rows) > total * FREQUENT_SHARE).select(
        F.col(key).alias("_frequent"), answer.alias("_at_hand"))
    other = right.where(F.col(rows) <= total * FREQUENT_SHARE).select(
        F.col(key).alias("_other"), F.lit(0).alias("_zero"), answer.alias("_fetched"))
    dealt = (left.join(F.broadcast(frequent), F.col(key) == F.col("_frequent"), "left")
             .withColumn("_slot", F.when(F.col("_at_hand").isNull(), 0)
                         .otherwise(1 + F.pmod(F.xxhash64(spread_by), F.lit(1 << 30)).cast("int"))))
    joined = dealt.join(other, (F.col("_slot") == F.col("_zero")) & (F.col(key) == F.col("_other")), "left")
    found = F.coalesce("_at_hand", "_fetched")
    if how == "inner":
        joined = joined.where(found.isNotNull())
    return joined.select(*[left[c] for c in left.columns], *[found[v].alias(v) for v in values])
