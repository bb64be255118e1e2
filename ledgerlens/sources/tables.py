"""Typed ledger tables.

A tables folder holds one Parquet dataset per table, named
``<table>.parquet``.  Reads use an explicit schema so that a folder of
several files never triggers schema inference and so that the column types
the analyses rely on are checked up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("block_ts", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

BLOCKS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("miner", T.StringType()),
    T.StructField("difficulty", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("gas_limit", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("block_ts", T.LongType()),
    T.StructField("tx_count", T.IntegerType()),
])

CONTRACTS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("is_erc20", T.BooleanType()),
    T.StructField("is_erc721", T.BooleanType()),
    T.StructField("block_number", T.StringType()),
    T.StructField("block_ts", T.LongType()),
])

SCAM_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("extra", T.StringType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RECEIPTS = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("gas_used", T.LongType()),
])

FLOWS = T.StructType([
    T.StructField("transfer_id", T.LongType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("block_ts", T.LongType()),
])

TABLES = {
    "ledger_tx": TRANSACTIONS,
    "ledger_blocks": BLOCKS,
    "ledger_contracts": CONTRACTS,
    "scam_reports": SCAM_REPORTS,
    "export_lines": EXPORT_LINES,
    "ledger_receipts": RECEIPTS,
    "ledger_text": EXPORT_LINES,
    "ledger_flows": FLOWS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one ledger table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_tx")


def read_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_blocks")


def read_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_contracts")


def read_scam_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scam_reports")


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def read_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_receipts")
