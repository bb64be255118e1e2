"""A lasting transaction store with monthly counts.

The store is a folder with a log.  Run N writes the rows it adds to
``rows/run=N`` and the monthly counts after it to ``months/run=N``; its entry
in the log comes last and makes them valid.  A run that stopped halfway has no
entry, so the next one takes its number and overwrites what it left.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_start
from ledgerlens.plans.loads import _commit, _notes
from ledgerlens.plans.quality import TX_COLUMNS
from ledgerlens.session import scratch_dir
from ledgerlens.sources import read_transactions
from ledgerlens.sources.tables import TRANSACTIONS

MONTHS = "month date, tx_count bigint"
REPORT = "run int, delivered bigint, added bigint, repeated bigint, stored bigint, months_changed bigint"
_REST = [c for c in TX_COLUMNS if c not in ("tx_hash", "ingest_ts", "block_ts")]


def _first_delivery(*others: str) -> F.Column:
    """Greatest for the smallest ``ingest_ts``, then for the greatest ``block_ts``."""
    return F.struct((-F.unix_micros("ingest_ts")).alias("early"), "block_ts", *others)


class TransactionStore:
    """One row per transaction, its first delivery, kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _runs(self) -> list[dict]:
        return sorted((json.loads(note) for note in _notes(self.spark, self.folder)), key=lambda run: run["number"])

    def _read(self, kind: str, runs: list[int], schema) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{kind}/run={n}" for n in runs])

    def transactions(self) -> DataFrame:
        """The stored rows.  Runs that found an earlier delivery of a known hash wrote it again."""
        rows = self._read("rows", [run["number"] for run in self._runs()], TRANSACTIONS)
        if not any(run["corrected"] for run in self._runs()):
            return rows
        best = rows.groupBy("tx_hash").agg(F.max(_first_delivery("ingest_ts", *_REST)).alias("r"))
        return best.select(*[F.col(c if c == "tx_hash" else f"r.{c}").alias(c) for c in rows.columns])

    def months(self) -> DataFrame:
        """Stored transactions per UTC month of ``block_ts``."""
        return self._read("months", [run["number"] for run in self._runs()][-1:], MONTHS)

    def add(self, delivered: DataFrame) -> dict:
        """Merge delivered rows into the store and return the run's log entry.

        Only hashes that the store lacks are added, or that it knows by a later delivery
        alone.  Of the stored rows the run reads ``tx_hash``, ``ingest_ts`` and ``block_ts``.
        """
        runs = self._runs()
        number, before = len(runs), runs[-1]["stored"] if runs else 0
        first = delivered.groupBy("tx_hash").agg(F.max(_first_delivery("ingest_ts", *_REST)).alias("r"))
        known = self.transactions().select(F.col("tx_hash").alias("known"), _first_delivery().alias("kept"))
        news = first.join(known, F.col("tx_hash") == F.col("known"), "left").where(
            F.col("known").isNull() | (F.struct("r.early", "r.block_ts") > F.col("kept")))
        path = f"{self.folder}/rows/run={number}"
        news.select(*[F.col(c if c == "tx_hash" else f"r.{c}").alias(c) for c in TX_COLUMNS],
                    F.col("known").isNull().alias("is_new"), F.col("kept.block_ts").alias("old_ts")
                    ).write.mode("overwrite").parquet(path)
        written = self.spark.read.parquet(path)
        added, changed, months = written.agg(
            F.count_if("is_new"), F.count_if(~F.col("is_new")),
            F.count_distinct(F.when(F.col("is_new"), month_start("block_ts")))).first()
        here = written.select(month_start("block_ts").alias("month"), F.lit(1).alias("n"))
        gone = written.where("not is_new").select(month_start("old_ts"), F.lit(-1))
        counts = here.union(gone).union(self.months()).where("month is not null").groupBy("month").agg(
            F.sum("n").alias("tx_count")).where("tx_count > 0")
        counts.write.mode("overwrite").parquet(f"{self.folder}/months/run={number}")
        rows = delivered.count()
        run = {"number": number, "delivered": rows, "added": added, "repeated": rows - added,
               "stored": before + added, "months_changed": months, "corrected": changed}
        _commit(self.spark, self.folder, number, json.dumps(run))
        return run


def ledger_store_refresh(tx: DataFrame, folder: str) -> DataFrame:
    """Add the deliveries of each UTC year to a transaction store, oldest first, and report each run."""
    spark, store = tx.sparkSession, TransactionStore(tx.sparkSession, folder)
    micros = F.unix_micros("ingest_ts")
    year = F.year(F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int")))
    at = lambda value: F.timestamp_micros(F.lit(value))
    spans = tx.where("ingest_ts is not null").groupBy(year.alias("y")).agg(F.min(micros), F.max(micros)).collect()
    reports = []
    for run, first, last in sorted(map(tuple, spans)):
        entry = store.add(tx.where(F.col("ingest_ts").between(at(first), at(last))))
        reports.append((run, *[entry[c] for c in ("delivered", "added", "repeated", "stored", "months_changed")]))
    return spark.createDataFrame(reports, REPORT)


def ledger_store_refresh_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return ledger_store_refresh(read_transactions(spark, tables_dir), target or scratch_dir(spark, "store"))
