"""Balances of addresses over time.

An address keeps its balance until its next transfer, so a balance holds for a
span of months.  Writing it once per month would multiply the addresses by the
months.  Spans are cut into aligned blocks of 1, 2, 4, ... months instead, a
few for each span.  The largest balances of a month are among the largest of
the blocks that hold it, and each block keeps only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_label
from ledgerlens.operators import top_k_per_group
from ledgerlens.plans.common import address_roles, with_amount, with_month
from ledgerlens.sources import read_transactions

#: Blocks of up to 2^16 months; a span reaches to the year 9999 at most.
_LEVELS = range(17)
_END = 12 * 10_000


def _month_number(month: str) -> Column:
    return F.year(month) * 12 + F.month(month) - 1


def _block(level: int, number: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), number.cast("int").alias("block"))


def _aligned_blocks(first: Column, end: Column) -> Column:
    """The fewest aligned blocks that make up the months from ``first`` to before ``end``."""
    found = []
    for level in _LEVELS:
        # Blocks of this size that lie inside; an odd one at either end has no larger block inside.
        lo, hi = F.shiftright(first + ((1 << level) - 1), level), F.shiftright(end, level)
        found += [F.when((lo < hi) & (lo % 2 == 1), _block(level, lo)),
                  F.when((lo < hi) & (hi % 2 == 1), _block(level, hi - 1))]
    return F.array_compact(F.array(*found))


def monthly_richest_addresses(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the largest balance at the end of each month with transfers."""
    rows = with_month(with_amount(tx)).where("m is not null")
    signed = F.when(F.col("is_sender") == 1, -F.col("amount")).otherwise(F.col("amount"))
    changes = address_roles(rows, "m", "amount").groupBy("address", "m").agg(
        F.sum(signed).alias("change"), F.count("amount").alias("n")).where("n > 0")
    own = Window.partitionBy("address").orderBy("m")
    spans = changes.select(
        "address", F.sum("change").over(own).cast("decimal(38,0)").alias("balance"), _month_number("m").alias("first"),
        F.coalesce(F.lead(_month_number("m")).over(own), F.lit(_END)).alias("end")).where("balance > 0")
    pieces = spans.select("address", "balance", F.explode(_aligned_blocks(F.col("first"), F.col("end"))).alias("b"))
    best = top_k_per_group(pieces.select("b.*", "address", "balance"), ["level", "block"], "balance", ["address"], k)
    months = changes.select("m").distinct().withColumn("b", F.explode(F.array(
        *[_block(level, F.shiftright(_month_number("m"), level)) for level in _LEVELS])))
    held = months.select("m", "b.*").join(best.drop("rank"), ["level", "block"])
    return top_k_per_group(held, ["m"], "balance", ["address"], k).select(
        month_label("m").alias("month"), "rank", "address", "balance")


def monthly_richest_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_richest_addresses(read_transactions(spark, tables_dir))
