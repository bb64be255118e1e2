"""Per-address views: first and last activity, monthly active and new
addresses, net flow, spelling variants and contract-facing activity.

Sender and recipient roles come from one scan of the transactions
(``explode`` of a two-element array), never from a union that would read
the table twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_label, month_start, utc_day, valid_epoch
from ledgerlens.operators import with_previous
from ledgerlens.plans.common import address_roles, with_amount
from ledgerlens.plans.rankings import contract_flags
from ledgerlens.sources import read_contracts, read_scam_reports, read_transactions



def _zero():
    return F.lit(0).cast("decimal(38,0)")


def address_first_last_seen(tx: DataFrame) -> DataFrame:
    """First and last block time per address, and rows as sender and recipient."""
    roles = address_roles(tx, "block_ts")
    return roles.groupBy("address").agg(
        F.min("block_ts").alias("first_ts"), F.max("block_ts").alias("last_ts"),
        F.sum("is_sender").cast("bigint").alias("sent"),
        F.sum("is_recipient").cast("bigint").alias("received"))


def monthly_active_addresses(tx: DataFrame) -> DataFrame:
    """Exact distinct active addresses per month, overall and per role.

    Reduced first to one row per (month, address) with role flags, then
    counted per month: two partial/final aggregates instead of three
    distinct counts over the raw rows.
    """
    roles = address_roles(tx.withColumn("m", month_start("block_ts")).where(F.col("m").isNotNull()),
                          "m")
    per = roles.groupBy("m", "address").agg(F.max("is_sender").alias("s"),
                                            F.max("is_recipient").alias("r"))
    return (per.groupBy("m").agg(F.count(F.lit(1)).alias("active"),
                                 F.sum("s").cast("bigint").alias("senders"),
                                 F.sum("r").cast("bigint").alias("recipients"))
            .select(month_label("m").alias("month"), "active", "senders", "recipients"))


def approx_monthly_active_addresses(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active addresses per month.

    Each task keeps one fixed-size sketch per month, so the shuffle carries
    sketches, not addresses; ``rsd`` is the target relative standard error.
    """
    roles = address_roles(tx.withColumn("m", month_start("block_ts")).where(F.col("m").isNotNull()),
                          "m")
    return (roles.groupBy("m").agg(F.approx_count_distinct("address", rsd).alias("active_estimate"))
            .select(month_label("m").alias("month"), "active_estimate"))


def monthly_new_addresses(tx: DataFrame) -> DataFrame:
    """Addresses whose first activity falls in each month, with a running total."""
    valid = tx.withColumn("m", month_start("block_ts")).where(F.col("m").isNotNull())
    first = address_roles(valid, "block_ts").groupBy("address").agg(
        F.min("block_ts").alias("first_ts"))
    per = (first.groupBy(month_start("first_ts").alias("m"))
           .agg(F.count(F.lit(1)).alias("new_addresses")))
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(month_label("m").alias("month"), "new_addresses",
                      F.sum("new_addresses").over(w).alias("cumulative"))


def net_flow_by_address(tx: DataFrame) -> DataFrame:
    """Exact received minus sent per address over valid amounts (fees ignored)."""
    roles = address_roles(with_amount(tx), "amount")
    per = roles.groupBy("address").agg(
        F.coalesce(F.sum(F.when(F.col("is_recipient") == 1, F.col("amount"))), _zero()).alias("received"),
        F.coalesce(F.sum(F.when(F.col("is_sender") == 1, F.col("amount"))), _zero()).alias("sent"),
        F.count("amount").alias("n")).where(F.col("n") > 0)
    return per.select("address", "received", "sent",
                      (F.col("received") - F.col("sent")).cast("decimal(38,0)").alias("net"))


def address_spelling_variants(tx: DataFrame, contracts: DataFrame, scams: DataFrame) -> DataFrame:
    """Normal forms (lower case, trimmed) written in two or more raw spellings."""
    texts = (tx.select(F.explode(F.array("from_address", "to_address")).alias("raw"))
             .unionByName(contracts.select(F.col("address").alias("raw")))
             .unionByName(scams.select(F.col("address").alias("raw"))))
    texts = texts.where(F.col("raw").isNotNull() & (F.col("raw") != ""))
    normal = F.lower(F.regexp_replace("raw", r"^\s+|\s+$", ""))
    per_raw = texts.groupBy(normal.alias("normal_address"), "raw").agg(F.count(F.lit(1)).alias("n"))
    per = per_raw.groupBy("normal_address").agg(
        F.sort_array(F.collect_list("raw")).alias("spellings"),
        F.sum("n").alias("occurrences"))
    return per.where(F.size("spellings") >= 2)


def contract_daily_active_senders(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract and UTC day, distinct senders and rows.

    Senders are counted before the join with the contract list, which then
    sees one row per recipient and day, however busy the recipient is.
    """
    rows = tx.withColumn("day", utc_day("block_ts")).where(
        F.col("day").isNotNull() & F.col("to_address").isNotNull())
    per_sender = rows.groupBy(F.col("to_address").alias("address"), "day", "from_address").agg(
        F.count(F.lit(1)).alias("n"))
    per_day = per_sender.groupBy("address", "day").agg(F.count(F.lit(1)).alias("senders"),
                                                       F.sum("n").alias("tx_count"))
    return per_day.join(contracts.select("address"), "address", "left_semi")


def token_standard_value(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly amount and rows by recipient kind: erc20, erc721, contract, other.

    Rows are reduced to (month, recipient) before the lookup of the
    recipient's kind.
    """
    rows = with_amount(tx).withColumn("m", month_start("block_ts")).where(F.col("m").isNotNull())
    per = (rows.groupBy("m", F.col("to_address").alias("address"))
           .agg(F.count("amount").alias("n"), F.sum("amount").alias("v"))
           .where(F.col("n") > 0))
    flags = contract_flags(contracts).withColumn("is_contract", F.lit(True))
    kinds = per.join(flags, "address", "left")
    kind = (F.when(F.col("is_erc20"), "erc20").when(F.col("is_erc721"), "erc721")
            .when(F.col("is_contract"), "contract").otherwise("other"))
    return (kinds.groupBy("m", kind.alias("kind"))
            .agg(F.sum("n").alias("tx_count"), F.sum("v").alias("total_value"))
            .select(month_label("m").alias("month"), "kind", "tx_count", "total_value"))


def monthly_contract_creations(contracts: DataFrame) -> DataFrame:
    """Distinct contract addresses per creation month, by token interface."""
    distinct = contracts.dropDuplicates(["address"])
    rows = distinct.withColumn("m", month_start("block_ts")).where(F.col("m").isNotNull())
    return (rows.groupBy("m").agg(F.count(F.lit(1)).alias("contracts"),
                                  F.count(F.when(F.col("is_erc20"), 1)).alias("erc20"),
                                  F.count(F.when(F.col("is_erc721"), 1)).alias("erc721"))
            .select(month_label("m").alias("month"), "contracts", "erc20", "erc721"))


def contract_creation_tx_monthly(tx: DataFrame) -> DataFrame:
    """Monthly rows with an empty or NULL recipient and their mean gas."""
    rows = tx.where(F.col("to_address").isNull() | (F.col("to_address") == "")).withColumn(
        "m", month_start("block_ts")).where(F.col("m").isNotNull())
    return (rows.groupBy("m").agg(
                F.count(F.lit(1)).alias("creations"),
                F.count(F.when(F.col("to_address").isNull(), 1)).alias("null_recipient"),
                (F.sum(F.col("gas").cast("decimal(38,0)")).cast("double") / F.count("gas")).alias("avg_gas"))
            .select(month_label("m").alias("month"), "creations", "null_recipient", "avg_gas"))


def contract_first_use(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract address: creation time, first incoming transaction time,
    the wait between them in seconds and the rows received.

    Transactions are reduced to one row per recipient before the join, so a
    heavily used contract costs one row per task in the shuffle.  Contracts
    never paid keep NULL times and 0 rows.
    """
    created = contracts.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.min("block_ts").alias("created_ts"))
    used = (tx.where(F.col("to_address").isNotNull())
            .groupBy(F.col("to_address").alias("address"))
            .agg(F.min("block_ts").alias("first_tx_ts"), F.count(F.lit(1)).alias("tx_rows")))
    joined = created.join(used, "address", "left")
    return joined.select("address", "created_ts", "first_tx_ts",
                         (F.col("first_tx_ts") - F.col("created_ts")).alias("wait_seconds"),
                         F.coalesce("tx_rows", F.lit(0)).alias("tx_rows"))


def address_activity_sessions(tx: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Per sending address, rows split into sessions by idle gaps.

    A session is a burst of sends separated from the next by more than
    ``gap_seconds`` of silence; bots send in many short regular sessions,
    people in few.

    Rows are those with a block time inside years 1-9999 (repeated rows
    each).  The previous send of each row is found per address over ranges
    of ``gap_seconds`` of time, so a very active address is spread over many
    tasks instead of one ordered window.
    """
    rows = tx.where(valid_epoch("block_ts")).select(F.col("from_address").alias("address"),
                                                    "block_ts")
    linked = with_previous(rows, "block_ts", [], width=gap_seconds, by=["address"])
    gap = F.col("block_ts") - F.col("prev_block_ts")
    flagged = linked.select("address", "block_ts", gap.alias("gap"))
    per = flagged.groupBy("address").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count(F.when(F.col("gap").isNull() | (F.col("gap") > gap_seconds), 1)).alias("sessions"),
        F.max("gap").alias("max_gap_seconds"),
        F.min("block_ts").alias("first_ts"), F.max("block_ts").alias("last_ts"))
    return per.select("address", "tx_count", "sessions",
                      (F.col("tx_count") / F.col("sessions")).alias("avg_session_rows"),
                      "max_gap_seconds", "first_ts", "last_ts")


def dormant_reactivations(tx: DataFrame, idle_days: int = 365) -> DataFrame:
    """Per UTC month, sends by addresses that had been silent for more than
    ``idle_days``: how many such reactivations and how many addresses.

    An address's previous send is found per address over time ranges (see
    ``with_previous``), so long-lived busy senders are spread over many
    tasks.  Only sends with a block time inside years 1-9999 count.
    """
    gap = idle_days * 86400
    rows = tx.where(valid_epoch("block_ts")).select(F.col("from_address").alias("address"),
                                                    "block_ts")
    linked = with_previous(rows, "block_ts", [], width=gap, by=["address"])
    woken = linked.where((F.col("block_ts") - F.col("prev_block_ts")) > gap)
    return (woken.groupBy(month_start("block_ts").alias("m"))
            .agg(F.count(F.lit(1)).alias("reactivations"),
                 F.countDistinct("address").alias("addresses"))
            .select(month_label("m").alias("month"), "reactivations", "addresses"))


def address_first_last_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_first_last_seen(read_transactions(spark, tables_dir))


def monthly_active_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_active_addresses(read_transactions(spark, tables_dir))


def approx_monthly_active_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_monthly_active_addresses(read_transactions(spark, tables_dir))


def monthly_new_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_new_addresses(read_transactions(spark, tables_dir))


def net_flow_by_address_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net_flow_by_address(read_transactions(spark, tables_dir))


def address_spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_spelling_variants(read_transactions(spark, tables_dir),
                                     read_contracts(spark, tables_dir),
                                     read_scam_reports(spark, tables_dir))


def contract_daily_active_senders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_daily_active_senders(read_transactions(spark, tables_dir),
                                         read_contracts(spark, tables_dir))


def token_standard_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_standard_value(read_transactions(spark, tables_dir),
                                read_contracts(spark, tables_dir))


def monthly_contract_creations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_contract_creations(read_contracts(spark, tables_dir))


def contract_creation_tx_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_creation_tx_monthly(read_transactions(spark, tables_dir))


def contract_first_use_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_first_use(read_transactions(spark, tables_dir), read_contracts(spark, tables_dir))


def address_activity_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_activity_sessions(read_transactions(spark, tables_dir))


def dormant_reactivations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dormant_reactivations(read_transactions(spark, tables_dir))
