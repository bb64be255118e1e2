"""Table loads: month-partitioned transactions, restartable incremental
loads, the contract dimension upsert, text reports and the one-shot run of
the sixteen core ledger analyses.

Every load that runs in batches records its progress next to its output:
batch N writes its own folder (overwriting any partial attempt) and then a
commit marker.  A restart resumes after the last committed batch, and
re-running a batch rewrites the same folder, so no row is lost or written
twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_start, parse_amount
from ledgerlens.plans import activity, blocks, gas, rankings, scams
from ledgerlens.plans.quality import TX_COLUMNS
from ledgerlens.session import scratch_dir
from ledgerlens.sources import (
    read_blocks, read_contracts, read_scam_reports, read_transactions,
)
from ledgerlens.sources.sinks import (
    key_value_lines, ranked_report_lines, write_lines, write_ranked_report,
)


# ---------------------------------------------------------------- progress log

def _committed(spark: SparkSession, root: str) -> set[int]:
    """Batches whose commit marker exists under ``root/_commits``."""
    try:
        marks = spark.read.json(f"{root}/_commits")
        return {int(r["batch"]) for r in marks.select("batch").distinct().collect()}
    except AnalysisException:
        return set()


def _notes(spark: SparkSession, root: str) -> list[str]:
    """What the commit markers say of each finished batch."""
    try:
        return [r["info"] for r in spark.read.json(f"{root}/_commits").select("info").collect()]
    except AnalysisException:
        return []


def _commit(spark: SparkSession, root: str, batch: int, info: str) -> None:
    """Record a finished batch; written after the batch's data, so a marker
    always means complete output."""
    (spark.createDataFrame([(info,)], "info string").coalesce(1)
     .write.mode("overwrite").json(f"{root}/_commits/batch={batch}"))


# ------------------------------------------------------ partitioned by month

def partition_transactions_by_month(tx: DataFrame, path: str) -> DataFrame:
    """Write every row with ``amount`` and a ``yyyy-MM`` month partition.

    Dynamic partition overwrite replaces exactly the months present, so a
    rerun never appends twice.  Returns per written month the rows and the
    rows with a NULL amount, read back from the table.
    """
    typed = tx.select(*TX_COLUMNS, parse_amount("value").alias("amount"),
                      F.date_format(month_start("block_ts"), "yyyy-MM").alias("month"))
    # Rows of a month are brought together, and a large month is spread again, so that
    # not every task writes a file for every month.
    (typed.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))
    back = tx.sparkSession.read.parquet(path)
    return back.groupBy("month").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count(F.when(F.col("amount").isNull(), 1))
                                     .alias("null_amount_rows"))


def read_transactions_by_month(spark: SparkSession, path: str, first: str | None = None,
                                last: str | None = None) -> DataFrame:
    """Read a month-partitioned transaction table, optionally only the
    ``yyyy-MM`` months from ``first`` to ``last``.

    The bounds filter the partition column, so Spark lists and reads only
    the matching month folders.
    """
    df = spark.read.parquet(path)
    if first is not None:
        df = df.where(F.col("month") >= first)
    if last is not None:
        df = df.where(F.col("month") <= last)
    return df


# ------------------------------------------------- incremental transactions

def ingest_batches(tx: DataFrame, period: str = "year") -> list[tuple[int, int] | None]:
    """First and last ``ingest_ts`` of each period of delivery, in epoch microseconds.

    The list holds one entry per period of the delivery calendar, and first
    None if some rows have no ``ingest_ts``.
    """
    at = F.unix_micros("ingest_ts")
    keys = (tx.groupBy(F.unix_micros(F.date_trunc(period, "ingest_ts")).alias("b"))
            .agg(F.min(at).alias("first"), F.max(at).alias("last")).collect())
    spans = sorted((r["first"], r["last"]) for r in keys if r["b"] is not None)
    return [None] * any(r["b"] is None for r in keys) + spans


def incremental_transaction_load(tx: DataFrame, target: str, period: str = "year",
                                 stop_after: int | None = None) -> DataFrame:
    """Merge deliveries batch by batch into a table keyed by ``tx_hash``.

    Transactions arrive in ``ingest_ts`` order.  Each run loads what was
    delivered since the last committed batch, one batch per ``period``.  A
    batch's new rows are the earliest delivery of each hash that the table
    lacks; they go to ``target/batch=N``, and a commit marker records the last
    ``ingest_ts`` read.  The next run starts at that very time again, so
    deliveries that share it are not lost, and rows without an ``ingest_ts``
    are read in every run.  Only the ``tx_hash`` column of earlier batches is
    read for the anti-join.  ``stop_after`` stops after that many batches (to
    resume later).  Returns the target table.
    """
    spark = tx.sparkSession
    notes = _notes(spark, target)
    mark = max((int(x) for x in notes if x != "no time"), default=None)
    at = lambda micros: F.timestamp_micros(F.lit(micros))
    new = tx if mark is None else tx.where(F.col("ingest_ts").isNull() | (F.col("ingest_ts") >= at(mark)))
    batches = ingest_batches(new, period)[:stop_after]
    if not notes and not batches:
        return tx.select(*TX_COLUMNS).limit(0)
    for n, span in enumerate(batches, len(notes)):
        rows = tx.where(F.col("ingest_ts").isNull() if span is None
                        else F.col("ingest_ts").between(at(span[0]), at(span[1])))
        first = (rows.groupBy("tx_hash")
                 .agg(F.min(F.struct("ingest_ts", *[c for c in TX_COLUMNS
                                                    if c not in ("tx_hash", "ingest_ts")]))
                      .alias("r"))
                 .select("tx_hash", *[F.col(f"r.{c}").alias(c) for c in TX_COLUMNS
                                      if c != "tx_hash"]))
        if n > 0:
            earlier = (spark.read.parquet(target).where(F.col("batch") < n).select("tx_hash"))
            first = first.join(earlier, "tx_hash", "left_anti")
        first.select(*TX_COLUMNS).write.mode("overwrite").parquet(f"{target}/batch={n}")
        _commit(spark, target, n, "no time" if span is None else str(span[1]))
    return spark.read.parquet(target).select(*TX_COLUMNS)


# ---------------------------------------------------------- contract upsert

def contracts_upsert(contracts: DataFrame, target: str, batches: int = 4,
                     stop_after: int | None = None) -> DataFrame:
    """Merge contract batches, in arrival order, into a dimension by address.

    ``contracts`` is the export as read from its files.  Each run merges the
    files that no committed batch has merged yet, in file order, in up to
    ``batches`` batches.  Within a file rows arrive in row order.  A later row
    replaces an address's non-NULL fields; NULL never overwrites.  Version N
    of the target merges version N-1 with batch N, and its commit marker names
    the files, so a restart resumes after the last committed version and a
    replayed batch rewrites the same version.
    """
    spark = contracts.sparkSession
    fields = ["is_erc20", "is_erc721", "block_number", "block_ts"]
    notes = [json.loads(x) for x in _notes(spark, target)]
    merged_files = {name for names in notes for name in names}
    file = F.col("_metadata.file_path")
    # One name per file of the export, as Spark's own listing holds them too.
    files = sorted({r[0] for r in contracts.select(file).distinct().collect()} - merged_files)
    per = max(1, -(-len(files) // batches))
    groups = [files[at:at + per] for at in range(0, len(files), per)]
    if not notes and not groups:
        return contracts.select("address", *fields)
    for n, names in enumerate(groups[:stop_after], len(notes)):
        rows = contracts.where(file.isin(names)).select(
            "address", *fields, F.struct(file, F.col("_metadata.row_index")).alias("pos"))
        latest = rows.groupBy("address").agg(*[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("pos"))).alias(c)
            for c in fields])
        if n > 0:
            prev = spark.read.parquet(f"{target}/version={n - 1}")
            both = prev.withColumnRenamed("address", "known").join(
                latest.select("address", *[F.col(c).alias(f"new_{c}") for c in fields]),
                F.col("known").eqNullSafe(F.col("address")), "full")
            latest = both.select(F.coalesce("address", "known").alias("address"),
                                 *[F.coalesce(f"new_{c}", c).alias(c) for c in fields])
        latest.write.mode("overwrite").parquet(f"{target}/version={n}")
        _commit(spark, target, n, json.dumps(names))
    last = max(_committed(spark, target))
    return spark.read.parquet(f"{target}/version={last}").select("address", *fields)


# ------------------------------------------------------------- text reports

def write_monthly_report_lines(tx: DataFrame, path: str) -> DataFrame:
    """Write monthly counts as ``"MM/yyyy"<TAB>count`` lines; return them."""
    lines = key_value_lines(activity.monthly_tx_count(tx), ["month"], "tx_count")
    write_lines(lines, path)
    return tx.sparkSession.read.text(path).withColumnRenamed("value", "line")


def write_ranked_contract_report(tx: DataFrame, contracts: DataFrame, path: str,
                                 k: int = 10) -> DataFrame:
    """Write the top contract listings as ``address, total`` lines and return the lines as written."""
    top = rankings.top_contract_listings_by_value(tx, contracts, k)
    report = ranked_report_lines(top, "address", "total_value",
                                 [F.col("total_value").desc(), F.col("address").asc_nulls_first()])
    write_ranked_report(report, path)
    # At most k lines in one file, so row ids follow their order.
    return tx.sparkSession.read.text(path).select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("rank"), F.col("value").alias("line"))


# --------------------------------------------------------------- run them all

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "monthly_tx_count": lambda t: activity.monthly_tx_count(t["tx"]),
    "monthly_avg_value": lambda t: activity.monthly_avg_value(t["tx"]),
    "top_contracts_by_value": lambda t: rankings.top_contracts_by_value(t["tx"], t["contracts"]),
    "top_contract_listings_by_value":
        lambda t: rankings.top_contract_listings_by_value(t["tx"], t["contracts"]),
    "top_miners_by_block_size": lambda t: rankings.top_miners_by_block_size(t["blocks"]),
    "pre_fork_monthly_tx_count": lambda t: activity.pre_fork_monthly_tx_count(t["tx"]),
    "post_fork_monthly_tx_count": lambda t: activity.post_fork_monthly_tx_count(t["tx"]),
    "pre_fork_monthly_avg_value": lambda t: activity.pre_fork_monthly_avg_value(t["tx"]),
    "post_fork_monthly_avg_value": lambda t: activity.post_fork_monthly_avg_value(t["tx"]),
    "post_fork_top_recipients": lambda t: rankings.post_fork_top_recipients(t["tx"]),
    "monthly_avg_gas_price": lambda t: gas.monthly_avg_gas_price(t["tx"]),
    "contract_block_monthly_avg_difficulty":
        lambda t: blocks.contract_block_monthly_avg_difficulty(t["blocks"], t["contracts"]),
    "contract_block_monthly_avg_gas_used":
        lambda t: blocks.contract_block_monthly_avg_gas_used(t["blocks"], t["contracts"]),
    "top_scam_categories_by_value":
        lambda t: scams.top_scam_categories_by_value(t["tx"], t["scams"]),
    "monthly_scam_tx_count": lambda t: scams.monthly_scam_tx_count(t["tx"], t["scams"]),
    "scam_status_counts": lambda t: scams.scam_status_counts(t["scams"]),
}


def run_all_analyses(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Read the four tables once, write every analysis to ``out_dir/<name>``.

    The inputs are pruned to the columns the analyses use and persisted, so
    each table is scanned once.  Outputs are overwritten on a rerun; any
    failing analysis fails the run.  Returns (analysis, rows).
    """
    tables = {
        "tx": read_transactions(spark, tables_dir).select(
            "from_address", "to_address", "value", "gas_price", "block_ts").persist(),
        "blocks": read_blocks(spark, tables_dir).select(
            "block_number", "miner", "difficulty", "size", "gas_used", "block_ts").persist(),
        "contracts": read_contracts(spark, tables_dir).select("address", "block_number").persist(),
        "scams": read_scam_reports(spark, tables_dir).select(
            "report_id", "address", "category", "status", "extra").persist(),
    }
    counts = []
    try:
        for name, build in ANALYSES.items():
            path = f"{out_dir}/{name}"
            build(tables).write.mode("overwrite").parquet(path)
            counts.append((name, spark.read.parquet(path).count()))
    finally:
        for df in tables.values():
            df.unpersist()
    return spark.createDataFrame(counts, "analysis string, rows bigint")


# ------------------------------------------------------------- job wrappers

def partition_transactions_by_month_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return partition_transactions_by_month(read_transactions(spark, tables_dir),
                                           target or scratch_dir(spark, "tx_by_month"))


def incremental_transaction_load_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return incremental_transaction_load(read_transactions(spark, tables_dir),
                                        target or scratch_dir(spark, "tx_incremental"))


def contracts_upsert_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return contracts_upsert(read_contracts(spark, tables_dir), target or scratch_dir(spark, "contracts_dim"))


def write_monthly_report_lines_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return write_monthly_report_lines(read_transactions(spark, tables_dir),
                                      target or scratch_dir(spark, "monthly_report"))


def write_ranked_contract_report_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return write_ranked_contract_report(read_transactions(spark, tables_dir),
                                        read_contracts(spark, tables_dir),
                                        target or scratch_dir(spark, "ranked_report"))


def run_all_analyses_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return run_all_analyses(spark, tables_dir, target or scratch_dir(spark, "analyses"))
