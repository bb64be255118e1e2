"""A hand-built micro ledger with worked-out answers.

All rows are made up for the tests.  ``1506815999`` is the last second of
September 2017 (UTC), ``1508131331`` the fork cutoff and ``1514764800`` the
first second of 2018.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.tables import BLOCKS, CONTRACTS, SCAM_REPORTS, TRANSACTIONS

T0 = dt.datetime(2019, 1, 1)


def _ts(i: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=i)


# (tx_hash, block_number, from, to, value, gas, gas_price, block_ts, ingest minute)
TX_ROWS = [
    ("h01", 1, "0xs1", "0xa", "10", 21000, 2, 1506815999, 1),
    ("h02", 1, "0xs1", "0xb", "0", 21000, 4, 1506815999, 2),
    ("h03", 2, "0xs2", "0xa", "20", 21000, 6, 1506816000, 3),
    ("h04", 3, "0xs2", "0xc", "40", 21000, 8, 1508131330, 4),
    ("h05", 4, "0xs3", "0xd", "60", 21000, 10, 1508131331, 5),
    ("h06", 4, "0xs3", "", "80", 53000, 16, 1508131331, 6),
    ("h07", 5, "0xs1", "0xe", "20000000000000000001", 21000, 30, 1514764800, 7),
    ("h08", 5, "0xs4", "0xa", "1.5", 21000, 50, 1514764800, 8),
    ("h09", 5, "0xs4", "0xc", "7", 21000, 1, None, 9),
    ("h10", 5, "0xs4", "0xa", " 9 ", 21000, None, 1514764800, 10),
    ("h10", 5, "0xs4", "0xa", " 9 ", 21000, None, 1514764800, 30),
    ("h11", 6, "0xs5", None, "5", 90000, 3, 1514764801000, 11),
]

CONTRACT_ROWS = [
    ("0xa", False, False, "1", 1506815999),
    ("0xa", False, False, "1", 1506815999),
    ("0xb", True, False, "2", 1506816000),
    ("0xe", False, True, "3", 1508131330),
    ("0x9", False, False, "4", None),
    ("0x8", False, False, "05", 1514764800),
]

BLOCK_ROWS = [
    (1, "bh1", "m1", 100, 500, 1000, 10, 1506815999, 2),
    (2, "bh2", "m2", 200, 700, 1000, 0, 1506816000, 1),
    (3, "bh3", "m1", 500, 100, 1000, 30, 1508131330, 1),
    (3, "bh3", "m1", 500, 100, 1000, 30, 1508131330, 1),
    (4, "bh4", "m3", 0, 0, 1000, 60, 1508131331, 2),
    (5, "bh5", "m4", 900, 50, 1000, 90, 1514764800, 0),
]

SCAM_ROWS = [
    (1, "0xa", "Scamming", "Offline", None),
    (2, "0xb", "Scamming", "Offline", None),
    (3, "0xc", "Scamming", "Active", None),
    (4, "0xc", "Phishing", "Active", None),
    (5, "0xd", "scamming", "Active", None),
    (6, "0xe", "Scamming", "Active", "extra"),
]


def transactions(spark: SparkSession) -> DataFrame:
    rows = [r[:8] + (_ts(r[8]),) for r in TX_ROWS]
    return spark.createDataFrame(rows, TRANSACTIONS)


def contracts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CONTRACT_ROWS, CONTRACTS)


def blocks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BLOCK_ROWS, BLOCKS)


def scams(spark: SparkSession) -> DataFrame:
    rows = [(i, a, c, s, None, None, e) for i, a, c, s, e in SCAM_ROWS]
    return spark.createDataFrame(rows, SCAM_REPORTS)

__all__ = ["BLOCKS", "CONTRACTS", "SCAM_REPORTS", "TRANSACTIONS", "transactions", "contracts",
           "blocks", "scams"]
