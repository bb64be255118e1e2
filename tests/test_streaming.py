"""Streaming jobs: results independent of batch boundaries and restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerlens.sources import read_blocks, read_transactions
from ledgerlens.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _stage_by_ingest(tx, folder, parts):
    """Write the table as ``parts`` files in delivery order (one per batch)."""
    ranked = tx.withColumn("b", F.ntile(parts).over(Window.orderBy("ingest_ts", "tx_hash")))
    for b in range(1, parts + 1):
        ranked.where(F.col("b") == b).drop("b").coalesce(1).write.parquet(f"{folder}/part{b:03d}")
    return [f"{folder}/part{b:03d}" for b in range(1, parts + 1)]


def _flat_source(spark, tmp_path, tx, parts):
    staged = _stage_by_ingest(tx, str(tmp_path / "staged"), parts)
    source = tmp_path / "source"
    os.makedirs(source)
    for i, folder in enumerate(staged):
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), source / f"{i:04d}-{name}")
    return str(source)


def test_block_stream_restart(spark, odd_dir, tmp_path):
    blocks = read_blocks(spark, odd_dir)
    source = tmp_path / "blocks"
    blocks.repartition(5).write.parquet(str(source))
    work = str(tmp_path / "w")
    got = jobs.stream_block_ingest(spark, str(source), work, files_per_batch=2)
    again = jobs.stream_block_ingest(spark, str(source), work, files_per_batch=2)
    distinct = blocks.dropDuplicates(["block_hash"])
    versions = distinct.groupBy("block_number").count().withColumnRenamed("count", "versions")
    expected = distinct.join(versions, "block_number").select(
        "block_hash", "block_number", "miner", "gas_used", "block_ts", "versions")
    assert _rows(got) == _rows(expected) == _rows(again)


def test_hourly_windows_close(spark, small_dir, tmp_path):
    tx = read_transactions(spark, small_dir)
    source = _flat_source(spark, tmp_path, tx, 2)
    out = jobs.stream_hourly_recipient_value(spark, source, str(tmp_path / "w"),
                                             files_per_batch=1)
    rows = out.collect()
    assert rows and all((r.window_end - r.window_start).total_seconds() == 3600 for r in rows)


def test_hourly_windows_written_once_across_restarts(spark, small_dir, tmp_path):
    tx = read_transactions(spark, small_dir)
    staged = _stage_by_ingest(tx, str(tmp_path / "staged"), 4)
    source = tmp_path / "source"
    os.makedirs(source)

    def deliver(indices):
        for i in indices:
            for name in sorted(os.listdir(staged[i])):
                if name.endswith(".parquet"):
                    os.link(os.path.join(staged[i], name), source / f"{i:04d}-{name}")

    work = str(tmp_path / "work")
    deliver([0, 1])
    first = jobs.stream_hourly_recipient_value(spark, str(source), work, files_per_batch=1).count()
    deliver([2, 3])
    out = jobs.stream_hourly_recipient_value(spark, str(source), work, files_per_batch=1)
    keys = out.select("window_start", "to_address")
    assert out.count() >= first
    assert keys.count() == keys.distinct().count()
