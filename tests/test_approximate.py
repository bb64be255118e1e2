"""Approximate, sampled and learned outputs checked against exact or
brute-force computations."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.plans import addresses, approximate, gas, models
from ledgerlens.sources import read_blocks, read_transactions
from ledgerlens.streaming import jobs


def test_approx_active_addresses_within_five_percent(spark, data_root):
    tx = read_transactions(spark, os.path.join(data_root, "sf0.1"))
    exact = {r.month: r.active for r in addresses.monthly_active_addresses(tx).collect()}
    approx = {r.month: r.active_estimate
              for r in addresses.approx_monthly_active_addresses(tx).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, small_dir):
    tx = read_transactions(spark, small_dir)
    got = {r.month: r for r in gas.approx_monthly_gas_price_quantiles(tx).collect()}
    prices = {}
    for r in gas._priced(tx).select(F.date_format("m", "MM/yyyy").alias("month"),
                                    "gas_price").collect():
        prices.setdefault(r.month, []).append(r.gas_price)
    for month, values in prices.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_recipients_bounds(spark, data_root):
    tx = read_transactions(spark, os.path.join(data_root, "sf0.01"))
    n = tx.count()
    counts = {r.to_address: r["count"] for r in tx.groupBy("to_address").count().collect()
              if r.to_address is not None}
    for layout in (tx, tx.repartition(7), tx.repartition(3, "to_address")):
        got = {r.address: r.est_count
               for r in approximate.approx_heavy_recipients(layout).collect()}
        assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
        assert all(counts[a] >= 0.005 * n and abs(c - counts[a]) <= 0.001 * n
                   for a, c in got.items())


def test_sample_is_reproducible_and_layout_free(spark, data_root):
    tx = read_transactions(spark, os.path.join(data_root, "sf0.1"))
    one = approximate.tx_sample_by_month(tx, fraction=0.1)
    two = approximate.tx_sample_by_month(tx.repartition(13), fraction=0.1)
    key = ["tx_hash", "ingest_ts"]
    a = sorted(tuple(r) for r in one.select(*key).collect())
    assert a == sorted(tuple(r) for r in two.select(*key).collect())
    total = tx.where(F.col("block_ts").between(0, 253402300799)).count()
    assert abs(len(a) - 0.1 * total) < 4 * math.sqrt(0.1 * 0.9 * total)


def test_hourly_windows_equal_batch_windows_in_one_batch(spark, small_dir, tmp_path):
    tx = read_transactions(spark, small_dir)
    source = str(tmp_path / "src")
    tx.coalesce(1).write.parquet(source)
    got = jobs.stream_hourly_recipient_value(spark, source, str(tmp_path / "w"))
    from ledgerlens.functions import parse_amount
    rows = (tx.where(F.col("block_ts").between(1438000000, 1600000000))
            .withColumn("amount", parse_amount("value")).where(F.col("amount").isNotNull()))
    # In one micro-batch the watermark only advances after the batch, so
    # every row is on time; the final watermark closes all but the newest
    # hour's windows.
    batch = (rows.groupBy(F.window(F.timestamp_seconds("block_ts"), "1 hour"), "to_address")
             .agg(F.sum("amount").alias("total_value"), F.count(F.lit(1)).alias("tx_count"))
             .select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), "to_address", "total_value",
                     "tx_count"))
    latest = rows.agg(F.max("block_ts")).first()[0]
    closed = batch.where(F.unix_timestamp("window_end") <= latest - 3600)
    key = lambda r: repr(tuple(r))
    assert sorted(got.collect(), key=key) == sorted(closed.collect(), key=key)


def test_clusters_are_nearest_centres(spark, small_dir):
    tx = read_transactions(spark, small_dir)
    out = models.address_behaviour_clusters(tx, read_blocks(spark, small_dir), k=4).toPandas()
    cols = models.FEATURES + ["mined"]
    x = out[cols].to_numpy()
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) > 0, x.std(axis=0, ddof=1), 1)
    centres = np.stack([z[out.cluster == c].mean(axis=0) for c in sorted(out.cluster.unique())])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    labels = np.array(sorted(out.cluster.unique()))[nearest]
    assert (labels == out.cluster.to_numpy()).mean() > 0.99


def test_heavy_recipients_are_found_without_python(spark):
    tx = spark.range(3000).selectExpr("if(id % 50 = 0, 'hub', if(id % 50 = 1, null, cast(id as string))) as to_address")
    found = approximate.approx_heavy_recipients(tx)
    assert [tuple(r) for r in found.collect()] == [("hub", 60)]
    assert approximate.approx_heavy_recipients(tx, 1e-6).count() == 2881
    assert "Pandas" not in found._jdf.queryExecution().executedPlan().toString()
