"""Streaming loads and alerts.

Sources are file streams over the export folders.  Each query keeps its
progress in a checkpoint folder, so a stopped query restarts at the first
unfinished micro-batch.  Outputs are written by ``foreachBatch`` into one
folder per batch id, overwritten if a batch is replayed after a failure, so
every batch lands exactly once.

First-delivery semantics rely on Spark's streaming aggregation state: per
``tx_hash`` the state keeps the earliest delivered row and the timestamp of
the micro-batch that first saw the hash (``current_timestamp()`` is fixed
per micro-batch and restored on replay).  A hash is new in a batch exactly
when that first-seen time equals the batch's time, whatever the batch
boundaries.  Large state belongs in the RocksDB state store, which the jobs
select when the session has no provider configured.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_label, month_start, parse_amount, valid_epoch
from ledgerlens.plans.quality import TX_COLUMNS
from ledgerlens.plans.scams import latest_scam_label
from ledgerlens.session import cut_lineage, scratch_dir
from ledgerlens.sources.tables import BLOCKS, TRANSACTIONS, read_scam_reports, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB)
        except AnalysisException:
            pass


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """File stream over a folder of Parquet files, or over one Parquet file
    (then its folder is the base path)."""
    reader = spark.readStream.schema(schema)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A file stream takes a non-glob path as its base folder; a one-file
        # glob keeps the file's folder as the base instead.
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = path[:-1] + "[t]"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def first_deliveries(stream: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per tx_hash, its earliest delivered row and whether it is new in the batch.

    Output columns: tx_hash, ingest_ts and the ``keep`` columns (default all)
    of the earliest delivery, ``first_seen`` (batch time that first saw the
    hash) and ``seen_now`` (this batch's time).  The state per hash holds
    only those columns, so a job that needs the month alone keeps a few bytes
    per hash.  Ties in ``ingest_ts`` break on the kept columns, so the choice
    is the same whatever the batch boundaries.  Micro-batch timestamps are
    taken when each batch is planned, after the previous one committed, so
    they increase from batch to batch.
    """
    order = [c for c in TX_COLUMNS if c not in ("tx_hash", "ingest_ts")]
    rest = order if keep is None else [c for c in order if c in keep]
    if keep is not None and rest != order:
        # Project away unneeded columns before the state; the tie-break on
        # the kept columns is enough because a job reads only those.
        stream = stream.select("tx_hash", "ingest_ts", *rest)
    stamped = stream.withColumn("seen_now", F.current_timestamp())
    agg = stamped.groupBy("tx_hash").agg(
        F.min(F.struct("ingest_ts", *rest)).alias("r"),
        F.min("seen_now").alias("first_seen"), F.max("seen_now").alias("seen_now"))
    return agg.select("tx_hash", *[F.col(f"r.{c}").alias(c) for c in ["ingest_ts"] + rest],
                      "first_seen", "seen_now")


def _new_in_batch(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("first_seen") == F.col("seen_now"))


def _run(query_builder: DataFrame, checkpoint: str,
         handle: Callable[[DataFrame, int], None]) -> None:
    """Run an update-mode stream through ``handle`` until it has caught up
    with its source (``availableNow``); a scheduler reruns it for new files."""
    query = (query_builder.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ------------------------------------------------------ monthly count stream

MONTHS = "month date, tx_count bigint, batch_id bigint"


def stream_monthly_tx_count(spark: SparkSession, source: str, work: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Maintain monthly counts of distinct hashes, by first delivery's month.

    The month table (one row per calendar month) lives in two slots,
    ``work/months/slot=0`` and ``slot=1``.  Batch N reads the slot written
    by batch N-1, adds the months its new hashes fall in, and overwrites the
    other slot, stamping rows with N.  A replayed batch rewrites the same
    slot from the same input, and the folder count stays fixed however long
    the stream runs.  Returns a snapshot of the month table after the last
    batch.
    """
    _use_rocksdb(spark)
    stream = read_stream(spark, source, TRANSACTIONS, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = _new_in_batch(batch).select(month_start("block_ts").alias("month")).where(
            F.col("month").isNotNull())
        delta = new.groupBy("month").agg(F.count(F.lit(1)).alias("delta"))
        prev = _read_or_empty(session, f"{work}/months/slot={(batch_id - 1) % 2}", MONTHS)
        prev = prev.where(F.col("batch_id") == batch_id - 1)
        months = (prev.join(delta, "month", "full")
                  .select("month", (F.coalesce("tx_count", F.lit(0))
                                    + F.coalesce("delta", F.lit(0))).alias("tx_count"),
                          F.lit(batch_id).cast("bigint").alias("batch_id")))
        months.write.mode("overwrite").parquet(f"{work}/months/slot={batch_id % 2}")

    _run(first_deliveries(stream, keep=["block_ts"]), f"{work}/checkpoint", handle)
    slots = _read_or_empty(spark, f"{work}/months", MONTHS + ", slot int")
    last = slots.agg(F.max("batch_id")).first()[0]
    final = slots.where(F.col("batch_id") == last)
    # The slots are rewritten by later runs, so hand back a stable snapshot.
    return cut_lineage(final.select(month_label("month").alias("month"), "tx_count"))


# -------------------------------------------------------- scam payment alerts

ALERTS = ("tx_hash string, from_address string, to_address string, category string, amount decimal(38,0), "
          "block_ts bigint, ingest_ts timestamp")


def stream_scam_payment_alerts(spark: SparkSession, source: str, scams: DataFrame, work: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """One alert per hash whose first delivery pays a labelled scam address.

    The label table (one row per reported address) is a static lookup
    joined to each batch's new hashes.  Alerts of batch N go to
    ``work/alerts/batch_id=N``; a replay rewrites that folder.  Files may
    arrive out of order: a hash delivered again is written anew with its
    earliest delivery so far, without a category if that pays no labelled
    address, and the last entry of each hash holds.
    """
    _use_rocksdb(spark)
    # Resolved once and materialised, so micro-batches reuse it instead of
    # re-reading and re-aggregating the scam list.
    labels = cut_lineage(latest_scam_label(scams).where(F.col("category").isNotNull())
                         .select(F.col("address").alias("to_address"), "category"))
    stream = read_stream(spark, source, TRANSACTIONS, files_per_batch)
    columns = [field.split(" ")[0] for field in ALERTS.split(", ")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        amount = parse_amount("value")
        paid = batch.withColumn("amount", F.when(amount > 0, amount)).join(labels, "to_address", "left")
        alerts = paid.withColumn("category", F.when(F.col("amount").isNotNull(), F.col("category"))).where(
            F.col("category").isNotNull() | (F.col("first_seen") < F.col("seen_now")))
        alerts.select(*columns).write.mode("overwrite").parquet(f"{work}/alerts/batch_id={batch_id}")

    keep = ["from_address", "to_address", "value", "block_ts"]
    _run(first_deliveries(stream, keep=keep), f"{work}/checkpoint", handle)
    entries = _read_or_empty(spark, f"{work}/alerts", ALERTS + ", batch_id bigint")
    last = entries.groupBy("tx_hash").agg(F.max(F.struct("batch_id", *columns[1:])).alias("last"))
    return last.select("tx_hash", "last.*").where(F.col("category").isNotNull()).select(*columns)


# ---------------------------------------------------- hourly recipient value

def stream_hourly_recipient_value(spark: SparkSession, source: str, work: str,
                                  files_per_batch: int | None = None,
                                  watermark: str = "1 hour") -> DataFrame:
    """Hourly event-time windows of exact amount and rows per recipient.

    Event time is ``block_ts``.  A block cannot be newer than its delivery,
    so rows more than an hour ahead of ``ingest_ts`` (for example with
    milliseconds for seconds) are left out and cannot push the watermark.  Windows are emitted once the watermark passes their end;
    rows arriving later than the watermark are dropped by design.
    """
    stream = read_stream(spark, source, TRANSACTIONS, files_per_batch)
    events = (stream.where(valid_epoch("block_ts") & (F.col("block_ts") <= F.unix_seconds("ingest_ts") + 3600))
              .select(F.timestamp_seconds("block_ts").alias("event_time"), "to_address",
                      parse_amount("value").alias("amount"))
              .where(F.col("amount").isNotNull()))
    windows = (events.withWatermark("event_time", watermark)
               .groupBy(F.window("event_time", "1 hour"), "to_address")
               .agg(F.sum("amount").alias("total_value"), F.count(F.lit(1)).alias("tx_count"))
               .select(F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "to_address", "total_value",
                       "tx_count"))
    query = (windows.writeStream.outputMode("append").format("parquet")
             .option("path", f"{work}/windows").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _read_or_empty(spark, f"{work}/windows",
                          "window_start timestamp, window_end timestamp, to_address string, "
                          "total_value decimal(38,0), tx_count bigint")


# -------------------------------------------------------- restartable blocks

def stream_block_ingest(spark: SparkSession, source: str, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Load the block export as a stream into a table with one row per hash.

    Rows equal in ``block_hash`` are copies, so streaming deduplication on
    the hash (state per hash) writes each block once; batch N's new blocks go
    to ``work/blocks/batch_id=N``.  Returns the table with ``versions``, the
    number of distinct hashes at each height.
    """
    _use_rocksdb(spark)
    stream = read_stream(spark, source, BLOCKS, files_per_batch)
    unique = stream.dropDuplicates(["block_hash"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/blocks/batch_id={batch_id}")

    query = (unique.writeStream.outputMode("append").option("checkpointLocation",
                                                           f"{work}/checkpoint")
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    table = _read_or_empty(spark, f"{work}/blocks", BLOCKS).drop("batch_id")
    versions = table.groupBy("block_number").agg(F.count(F.lit(1)).alias("versions"))
    return table.join(versions, "block_number").select(
        "block_hash", "block_number", "miner", "gas_used", "block_ts", "versions")


# ------------------------------------------------------------- job wrappers

def stream_monthly_tx_count_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return stream_monthly_tx_count(spark, table_path(tables_dir, "ledger_tx"),
                                   target or scratch_dir(spark, "stream_monthly"))


def stream_scam_payment_alerts_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return stream_scam_payment_alerts(spark, table_path(tables_dir, "ledger_tx"),
                                      read_scam_reports(spark, tables_dir),
                                      target or scratch_dir(spark, "stream_alerts"))


def stream_hourly_recipient_value_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return stream_hourly_recipient_value(spark, table_path(tables_dir, "ledger_tx"),
                                         target or scratch_dir(spark, "stream_hourly"))


def stream_block_ingest_restart_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return stream_block_ingest(spark, table_path(tables_dir, "ledger_blocks"),
                               target or scratch_dir(spark, "stream_blocks"))
