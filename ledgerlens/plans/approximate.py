"""Approximate and sampled views for very large ledgers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_label, month_start
from ledgerlens.sources import read_transactions


#: Below this share the sketch of frequent recipients is no longer sure to hold them all.
LEAST_SHARE = 1e-5


def approx_heavy_recipients(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Recipients receiving at least ``share`` of all rows, with exact counts.

    A sketch of frequent items, of bounded size and filled in one pass, names
    the candidates; it holds every recipient with ``share`` of the rows.  Only
    candidate rows are then counted exactly and compared with the total row
    count (a scalar subquery), so the full table is never shuffled by
    recipient.  Shares under ``LEAST_SHARE`` count all recipients.
    """
    total = tx.select(F.count(F.lit(1))).scalar()
    hits = tx.where("to_address is not null")
    if share >= LEAST_SHARE:
        # At most 2 / share recipients can stand above one with this share, given the sketch's error.
        top = math.ceil(2 / share)
        sketch = F.expr(f"approx_top_k(to_address, {top}, {min(1_000_000, 100 * top)})")
        candidates = hits.select(sketch.alias("top")).select(F.explode("top.item").alias("address"))
        hits = hits.join(F.broadcast(candidates), F.col("to_address") == F.col("address"), "left_semi")
    per = (hits.groupBy(F.col("to_address").alias("address"))
           .agg(F.count(F.lit(1)).alias("est_count")))
    return per.where(F.col("est_count") >= total * share)


def tx_sample_by_month(tx: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Reproducible uniform sample: the same fraction of every UTC month.

    A row is kept when a seeded 64-bit hash of its hash, delivery time and
    content falls below the fraction, so the sample does not depend on
    partitioning or file layout, is stratified by month in expectation, and
    a rerun returns the same rows.  Repeated rows are sampled together.
    """
    keyed = tx.withColumn("m", month_start("block_ts")).where(F.col("m").isNotNull())
    h = F.xxhash64(F.lit(seed), "tx_hash", "ingest_ts", "value", "block_ts")
    u = (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))
    return keyed.where(u < fraction).select(month_label("m").alias("month"),
                                            *[c for c in tx.columns])


def approx_heavy_recipients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_recipients(read_transactions(spark, tables_dir))


def tx_sample_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx_sample_by_month(read_transactions(spark, tables_dir))
