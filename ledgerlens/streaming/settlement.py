"""Transactions matched with their receipts while both arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_dir
from ledgerlens.sources import union_inputs
from ledgerlens.sources.tables import RECEIPTS, TRANSACTIONS, table_path
from ledgerlens.streaming.jobs import _read_or_empty, _run, _use_rocksdb, read_stream

SETTLED = "tx_hash string, block_ts bigint, outcome string, fee decimal(38,0)"


def stream_transaction_settlement(spark: SparkSession, transactions: str, receipts: str, work: str,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Outcome and fee of each transaction, however late its receipt comes, or the other way round.

    Both folders are streamed into one keyed state per ``tx_hash``: the first delivery of
    the transaction and its receipt.  The state has no time limit, so it grows with the
    number of hashes; it lies in RocksDB.  Whenever a complete pair changes, it is written to
    ``work/settled/batch_id=N``, and the last entry of a hash holds.  Called again with the
    same ``work``, the job resumes where it stopped.
    """
    _use_rocksdb(spark)
    tx = read_stream(spark, transactions, TRANSACTIONS, files_per_batch).select(
        "tx_hash", F.struct((-F.unix_micros("ingest_ts")).alias("early"), "block_ts", "gas_price").alias("tx"),
        F.lit(None).cast("struct<status:int,gas_used:bigint>").alias("receipt"))
    paid = read_stream(spark, receipts, RECEIPTS, files_per_batch).select(
        "tx_hash", F.lit(None).cast("struct<early:bigint,block_ts:bigint,gas_price:bigint>").alias("tx"),
        F.struct("status", "gas_used").alias("receipt"))
    pairs = union_inputs(tx, paid).groupBy("tx_hash").agg(F.max("tx").alias("tx"), F.max("receipt").alias("receipt"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        status = F.col("receipt.status")
        outcome = F.when(status == 1, "ok").when(status == 0, "failed").otherwise("unknown")
        fee = F.col("receipt.gas_used").cast("decimal(19,0)") * F.col("tx.gas_price").cast("decimal(19,0)")
        batch.where("tx is not null and receipt is not null").select(
            "tx_hash", "tx.block_ts", outcome.alias("outcome"), fee.cast("decimal(38,0)").alias("fee")
        ).write.mode("overwrite").parquet(f"{work}/settled/batch_id={batch_id}")

    _run(pairs, f"{work}/checkpoint", handle)
    entries = _read_or_empty(spark, f"{work}/settled", SETTLED + ", batch_id bigint")
    last = entries.groupBy("tx_hash").agg(F.max(F.struct("batch_id", "block_ts", "outcome", "fee")).alias("last"))
    return last.select("tx_hash", "last.block_ts", "last.outcome", "last.fee")


def stream_transaction_settlement_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return stream_transaction_settlement(spark, table_path(tables_dir, "ledger_tx"), table_path(tables_dir, "ledger_receipts"),
                                         target or scratch_dir(spark, "settlement"))
