"""Exact order statistics per group without ordering a whole group.

The k-th smallest value of a group is found in two passes.  The first
counts rows per (group, bucket), where the bucket is a monotone function of
the value on a log scale (sixteen buckets per power of two, mirrored for
negatives), and locates the bucket holding rank k from a table of at most a
few thousand buckets per group.  The second orders only the distinct values
inside that one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_OCTAVE = 16


def value_bucket(value: str) -> F.Column:
    """Monotone non-decreasing bucket of a numeric value (log scale)."""
    v = F.col(value)
    mag = F.floor(F.log2(F.abs(v.cast("double")) + 1.0) * BUCKETS_PER_OCTAVE).cast("int")
    return F.when(v < 0, -mag - 1).otherwise(mag)


def lower_quantile(df: DataFrame, group: Sequence[str], value: str, q: float = 0.5,
                   name: str = "quantile") -> DataFrame:
    """Per group: ``n`` (non-NULL values, repeats counted) and ``name``, the
    value at position ceil(q * n) of the group's values sorted ascending.

    The table of chosen buckets has one row per group and is broadcast, so
    callers should group by a bounded key such as a calendar month.
    """
    group = list(group)
    rows = df.where(F.col(value).isNotNull()).select(*group, value,
                                                      value_bucket(value).alias("_b"))
    coarse = rows.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    ranked = coarse.select(*group, "_b", "_c", F.sum("_c").over(upto).alias("_cum"),
                           F.sum("_c").over(Window.partitionBy(*group)).alias("n"))
    target = F.ceil(F.col("n") * q)
    chosen = ranked.where((F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)).select(
        *group, "_b", "n", (target - (F.col("_cum") - F.col("_c"))).alias("_k"))
    fine = (rows.join(F.broadcast(chosen), group + ["_b"])
            .groupBy(*group, value, "n", "_k").agg(F.count(F.lit(1)).alias("_c")))
    within = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    walked = fine.select(*group, value, "n", "_k", "_c", F.sum("_c").over(within).alias("_cum"))
    hit = walked.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
    return hit.select(*group, "n", F.col(value).alias(name))


def gini(df: DataFrame, group: Sequence[str], value: str, name: str = "gini") -> DataFrame:
    """Per group: ``n`` (non-NULL values) and the Gini coefficient of
    ``value`` (values are expected non-negative).

    With values sorted ascending, G = 2 * sum(i * x_i) / (n * sum(x)) - (n + 1) / n.
    A value v repeated c times after C smaller values contributes
    v * (c * C + c * (c + 1) / 2) to sum(i * x_i), and C is the number of
    values in lower log-scale buckets plus the smaller values inside v's own
    bucket.  Only the distinct values of one (group, bucket) are ordered
    together, never a whole group.
    """
    group = list(group)
    rows = df.where(F.col(value).isNotNull()).select(*group, value, value_bucket(value).alias("_b"))
    distinct = rows.groupBy(*group, "_b", value).agg(F.count(F.lit(1)).alias("_c"))
    in_bucket = Window.partitionBy(*group, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = distinct.withColumn("_below", F.coalesce(F.sum("_c").over(in_bucket), F.lit(0)))
    per_bucket = ranked.groupBy(*group, "_b").agg(F.sum("_c").alias("_bc"))
    lower = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group, "_b", F.coalesce(F.sum("_bc").over(lower), F.lit(0))
                                .alias("_off"))
    joined = ranked.join(offsets, group + ["_b"])
    c = F.col("_c").cast("double")
    before = (F.col("_off") + F.col("_below")).cast("double")
    x = F.col(value).cast("double")
    weighted = x * (c * before + c * (c + 1) / 2)
    sums = joined.groupBy(*group).agg(F.sum("_c").alias("n"), F.sum(weighted).alias("_ix"),
                                      F.sum(x * c).alias("_sx"))
    n = F.col("n").cast("double")
    g = F.when(F.col("_sx") > 0, 2 * F.col("_ix") / (n * F.col("_sx")) - (n + 1) / n)
    return sums.select(*group, "n", g.alias(name))
