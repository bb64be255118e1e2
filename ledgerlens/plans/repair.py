"""The clean transaction table: each transaction once, with a usable time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_start, parse_amount
from ledgerlens.operators import one_row_per_key
from ledgerlens.plans.blocks import BLOCK_ORDER
from ledgerlens.session import scratch_dir
from ledgerlens.sources import read_blocks, read_transactions

#: Block times that the ledger can hold, in epoch seconds.
FIRST_TIME, LAST_TIME = 1438000000, 1600000000
REPAIRED = ["tx_hash", "block_number", "from_address", "to_address", "amount", "gas", "gas_price", "block_ts",
            "time_source"]
_FIELDS = ["block_ts", "block_number", "from_address", "to_address", "value", "gas", "gas_price"]


def _usable(ts: Column) -> Column:
    return F.coalesce(ts.between(FIRST_TIME, LAST_TIME), F.lit(False))


def repaired_transactions(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """The first delivery of each transaction, its time repaired from milliseconds or its block.

    ``time_source`` tells where ``block_ts`` comes from: 'given', 'milliseconds',
    'block', or 'none' if no usable time exists and ``block_ts`` is NULL.
    """
    first = tx.groupBy("tx_hash").agg(F.max(F.struct((-F.unix_micros("ingest_ts")).alias("early"), *_FIELDS)).alias("r"))
    seconds = F.expr("block_ts div 1000")
    own = first.select("tx_hash", "r.*").withColumn("source", F.when(_usable(F.col("block_ts")), "given").when(
        _usable(seconds), "milliseconds"))
    timed = own.where("source is not null").withColumn(
        "block_ts", F.when(F.col("source") == "given", F.col("block_ts")).otherwise(seconds))
    # Only rows without a time of their own are joined; both parts read one shuffle.
    heights = one_row_per_key(blocks.select("block_number", *BLOCK_ORDER), "block_number", BLOCK_ORDER).select(
        "block_number", F.col("block_ts").alias("height_ts")).where(_usable(F.col("height_ts")))
    others = own.where("source is null").join(heights, "block_number", "left").withColumn(
        "block_ts", F.col("height_ts")).withColumn("source", F.when(F.col("height_ts").isNull(), "none").otherwise("block"))
    return timed.unionByName(others.drop("height_ts")).withColumn("amount", parse_amount("value")).withColumnRenamed(
        "source", "time_source").select(*REPAIRED)


def write_repaired_transactions(tx: DataFrame, blocks: DataFrame, folder: str) -> DataFrame:
    """Write the clean table to a new folder and return it.

    ``timed=true`` holds the transactions by UTC month, ``timed=false`` those without a
    usable time.  Both are tables of their own and come from one pass.
    """
    rows = repaired_transactions(tx, blocks).select(
        "*", F.col("block_ts").isNotNull().alias("timed"), F.date_format(month_start("block_ts"), "yyyy-MM").alias("month"))
    rows.hint("rebalance", "timed", "month").write.partitionBy("timed", "month").parquet(f"{folder}/transactions")
    return tx.sparkSession.read.schema(rows.schema).parquet(f"{folder}/transactions").select(*REPAIRED)


def repaired_transactions_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return write_repaired_transactions(read_transactions(spark, tables_dir), read_blocks(spark, tables_dir),
                                       target or scratch_dir(spark, "repaired"))
