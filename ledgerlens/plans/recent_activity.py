"""Distinct addresses over rolling windows, from a summary per day.

A day's addresses are kept as a HyperLogLog sketch of fixed size.  Sketches
merge, and adding an address twice changes nothing, so new days and late rows
are added without reading older transactions, and deliveries may overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.common import address_roles, with_day
from ledgerlens.plans.loads import _commit, _notes
from ledgerlens.session import scratch_dir
from ledgerlens.sources import read_transactions

#: Base-2 logarithm of a sketch's registers: 64 KB at most and a standard error of 0.4 %.
SKETCH_SIZE = 16
SUMMARY = "day date, addresses binary"


class DailyActivity:
    """Sketches of each day's active addresses, kept in ``folder``.

    Run N writes the days it touches to ``days/run=N``.  Its commit marker comes last
    and names the latest ``ingest_ts`` read, so a run that stopped halfway is repeated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def add(self, tx: DataFrame) -> None:
        """Add rows of any days, whether new, late or seen before."""
        number = len(_notes(self.spark, self.folder))
        latest = tx.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
        active = address_roles(with_day(tx).where("day is not null"), "day")
        (active.groupBy("day").agg(F.hll_sketch_agg("address", SKETCH_SIZE).alias("addresses"))
         .write.mode("overwrite").parquet(f"{self.folder}/days/run={number}"))
        _commit(self.spark, self.folder, number, str(latest or 0))

    def refresh(self, tx: DataFrame) -> None:
        """Add what was delivered since the last run; that very time is read again."""
        marks = [int(note) for note in _notes(self.spark, self.folder)]
        if marks:
            tx = tx.where(F.col("ingest_ts").isNull() | (F.col("ingest_ts") >= F.timestamp_micros(F.lit(max(marks)))))
        self.add(tx)

    def summaries(self) -> DataFrame:
        """(day, addresses), one row for each run that touched the day."""
        runs = range(len(_notes(self.spark, self.folder)))
        if not runs:
            return self.spark.createDataFrame([], SUMMARY)
        return self.spark.read.schema(SUMMARY).parquet(*[f"{self.folder}/days/run={n}" for n in runs])

    def active(self, days: int = 30) -> DataFrame:
        """Estimated distinct addresses of each day with rows and the ``days`` - 1 before it."""
        summaries = self.summaries()
        reached = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "addresses")
        merged = reached.groupBy("day").agg(
            F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias(f"active_{days}d"))
        return merged.join(summaries.select("day").distinct(), "day", "left_semi")


def rolling_30day_active_addresses(tx: DataFrame, folder: str) -> DataFrame:
    """Estimated distinct active addresses of the last 30 days, for each day with rows."""
    kept = DailyActivity(tx.sparkSession, folder)
    kept.refresh(tx)
    return kept.active(30)


def rolling_30day_active_addresses_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return rolling_30day_active_addresses(read_transactions(spark, tables_dir), target or scratch_dir(spark, "activity"))
