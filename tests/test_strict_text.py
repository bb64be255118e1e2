"""Text at the edge of what the parsers accept, and limits that must not drop data."""

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import blocks
from ledgerlens.streaming import jobs


def test_gas_utilization_of_very_full_blocks(spark):
    rows = [(n, f"h{n}", "m", 0, 1, 1, 10**9, 1500000000, 1) for n in range(3)]
    df = spark.createDataFrame(rows, "block_number bigint, block_hash string, miner string, difficulty bigint, "
                               "size bigint, gas_limit bigint, gas_used bigint, block_ts bigint, tx_count int")
    assert [tuple(r)[1:] for r in blocks.monthly_block_gas_utilization(df).collect()] == [(3, 1e9, 1e9)]


def transfers(spark, pairs):
    return spark.createDataFrame(pairs, "from_address string, to_address string")


def test_hourly_windows_after_2020(spark, tmp_path):
    # Made-up payments in 2021 and 2022; one has milliseconds for seconds.
    times = [1610000000, 1610000100, 1610000000000, 1650000000]
    df = spark.createDataFrame([("h", 1, "f", "t", "5", 1, 1, ts) for ts in times],
                               "tx_hash string, block_number bigint, from_address string, to_address string, "
                               "value string, gas bigint, gas_price bigint, block_ts bigint")
    df.withColumn("ingest_ts", F.timestamp_seconds(F.lit(1650000100))).coalesce(1).write.parquet(str(tmp_path / "in"))
    windows = jobs.stream_hourly_recipient_value(spark, str(tmp_path / "in"), str(tmp_path / "work"))
    assert [(int(r.total_value), r.tx_count) for r in windows.collect()] == [(10, 2)]
