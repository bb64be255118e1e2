"""Rankings of recipients, senders, pairs, contracts and miners.

Totals are aggregated per key before any join, so a recipient that takes a
large share of all rows is reduced to one row per task before the shuffle
and the join sees one row per address.  Joins against the contract table
carry no broadcast hint: Spark broadcasts it only when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` or, with adaptive execution,
when the measured shuffle output is small; otherwise it sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import FORK_CUTOFF
from ledgerlens.functions import month_label
from ledgerlens.operators import (
    before_cutoff, contract_transactions, from_cutoff, join_contract_totals,
    keep_positive, nonzero_totals, sum_by, top_k, top_k_per_group,
)
from ledgerlens.operators.quantiles import gini
from ledgerlens.plans.common import with_amount, with_month
from ledgerlens.session import scratch_dir
from ledgerlens.sources import read_blocks, read_contracts, read_transactions
from ledgerlens.sources.sinks import write_and_read_ranked


def received_totals(tx: DataFrame) -> DataFrame:
    """Exact total and count of valid amounts per recipient text.

    Invalid amounts are NULL, which ``sum`` and ``count`` skip; recipients
    without a valid amount are dropped after the aggregate.  Filtering rows
    first would make Spark evaluate the amount parser twice per row (once in
    the filter, once in the projection).
    """
    return (with_amount(tx)
            .groupBy(F.col("to_address").alias("address"))
            .agg(F.sum("amount").alias("total_value"), F.count("amount").alias("tx_count"))
            .where(F.col("tx_count") > 0))


def contract_flags(contracts: DataFrame) -> DataFrame:
    """One row per contract address: true if any of its rows has the flag."""
    return (contracts.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.coalesce(F.max("is_erc20"), F.lit(False)).alias("is_erc20"),
        F.coalesce(F.max("is_erc721"), F.lit(False)).alias("is_erc721")))


def address_received_totals(tx: DataFrame) -> DataFrame:
    """Exact total and count of valid amounts per recipient ('' and NULL distinct)."""
    return received_totals(tx)


def top_contracts_by_value(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Contracts by total received; each address once, zero totals dropped."""
    named = contract_transactions(nonzero_totals(received_totals(tx)), contracts, on="address")
    return top_k(named.select("address", "total_value"), "total_value", ["address"], k)


def top_contract_listings_by_value(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Totals paired with every contract row of the address; zero totals stay."""
    listed = join_contract_totals(received_totals(tx).select("address", "total_value"), contracts)
    return top_k(listed, "total_value", ["address"], k)


def contract_received_totals(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every contract with a nonzero total, with its token-interface flags."""
    flags = contract_flags(contracts)
    return nonzero_totals(received_totals(tx)).join(flags, "address", "inner").select(
        "address", "total_value", "tx_count", "is_erc20", "is_erc721")


def top_contracts_by_tx_count(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Contracts by number of rows received, with distinct senders."""
    pairs = (tx.where(F.col("to_address").isNotNull())
             .groupBy(F.col("to_address").alias("address"), "from_address")
             .agg(F.count(F.lit(1)).alias("n")))
    per = pairs.groupBy("address").agg(F.sum("n").alias("tx_count"),
                                       F.count(F.lit(1)).alias("senders"))
    return top_k(contract_transactions(per, contracts, on="address"), "tx_count", ["address"], k)


def top_miners_by_block_size(blocks: DataFrame, k: int = 10) -> DataFrame:
    """Miners by total bytes over blocks with positive size; copies all count."""
    per = sum_by(keep_positive(blocks, "size"), "miner", "size", name="total_size")
    return top_k(per, "total_size", ["miner"], k)


def _recipients_ranked(tx: DataFrame, k: int) -> DataFrame:
    per = received_totals(tx).select("address", "total_value")
    return top_k(per, "total_value", ["address"], k)


def post_fork_top_recipients(tx: DataFrame, cutoff: int = FORK_CUTOFF, k: int = 10) -> DataFrame:
    """Recipients of any kind ('' and NULL included) from the cutoff on."""
    return _recipients_ranked(from_cutoff(tx, cutoff), k)


def pre_fork_top_recipients(tx: DataFrame, cutoff: int = FORK_CUTOFF, k: int = 10) -> DataFrame:
    """Recipients of any kind strictly before the cutoff."""
    return _recipients_ranked(before_cutoff(tx, cutoff), k)


def fork_recipient_shift(tx: DataFrame, cutoff: int = FORK_CUTOFF) -> DataFrame:
    """Per recipient, exact totals before and after the cutoff and the change."""
    rows = with_amount(tx.where(F.col("block_ts").isNotNull()))
    before = F.col("block_ts") < cutoff
    zero = F.lit(0).cast("decimal(38,0)")
    per = rows.groupBy(F.col("to_address").alias("address")).agg(
        F.coalesce(F.sum(F.when(before, F.col("amount"))), zero).alias("before"),
        F.coalesce(F.sum(F.when(~before, F.col("amount"))), zero).alias("after"),
        F.count("amount").alias("n")).where(F.col("n") > 0)
    return per.select("address", "before", "after",
                      (F.col("after") - F.col("before")).cast("decimal(38,0)").alias("change"))


def top_senders_by_value(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k senders with the largest exact totals of valid amounts."""
    per = (with_amount(tx).groupBy(F.col("from_address").alias("address"))
           .agg(F.sum("amount").alias("total_value"), F.count("amount").alias("tx_count"))
           .where(F.col("tx_count") > 0))
    return top_k(per, "total_value", ["address"], k)


def top_address_pairs_by_value(tx: DataFrame, k: int = 100) -> DataFrame:
    """The k sender-recipient pairs with the largest exact totals."""
    per = (with_amount(tx.where(F.col("to_address").isNotNull()))
           .groupBy("from_address", "to_address")
           .agg(F.sum("amount").alias("total_value"), F.count("amount").alias("tx_count"))
           .where(F.col("tx_count") > 0))
    return top_k(per, "total_value", ["from_address", "to_address"], k)


def monthly_top_recipients(tx: DataFrame, k: int = 10) -> DataFrame:
    """Per month the k recipients with the largest totals, ranked 1..k."""
    rows = with_month(with_amount(tx)).where(F.col("m").isNotNull())
    per = (rows.groupBy("m", F.col("to_address").alias("address"))
           .agg(F.sum("amount").alias("total_value"), F.count("amount").alias("n"))
           .where(F.col("n") > 0))
    ranked = top_k_per_group(per, ["m"], "total_value", ["address"], k)
    return ranked.select(month_label("m").alias("month"), "rank", "address", "total_value")


def monthly_value_gini(tx: DataFrame) -> DataFrame:
    """Per UTC month, the Gini coefficient of exact positive totals received
    per recipient address: 0 when all receive the same, near 1 when one
    address takes almost everything.

    Totals are aggregated per (month, recipient) first; the coefficient
    ranks them by log-scale value buckets (``ledgerlens.operators.quantiles``),
    so no month is ordered as a whole.
    """
    rows = with_month(with_amount(tx)).where(F.col("m").isNotNull())
    per = (rows.groupBy("m", "to_address").agg(F.sum("amount").alias("total"))
           .where(F.col("total") > 0))
    out = gini(per, ["m"], "total", "gini")
    return out.select(month_label("m").alias("month"), F.col("n").alias("recipients"), "gini")


def address_received_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_received_totals(read_transactions(spark, tables_dir))


def top_contracts_by_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ranked report lines and return them parsed back, in rank order."""
    top = top_contracts_by_value(read_transactions(spark, tables_dir),
                                 read_contracts(spark, tables_dir))
    return write_and_read_ranked(top, "address", "total_value",
                                 scratch_dir(spark, "top_contracts_by_value"))


def top_contract_listings_by_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``address, total`` lines in rank order and return them parsed back."""
    top = top_contract_listings_by_value(read_transactions(spark, tables_dir),
                                         read_contracts(spark, tables_dir))
    return write_and_read_ranked(top, "address", "total_value",
                                 scratch_dir(spark, "top_contract_listings"))


def contract_received_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_received_totals(read_transactions(spark, tables_dir),
                                    read_contracts(spark, tables_dir))


def top_contracts_by_tx_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_contracts_by_tx_count(read_transactions(spark, tables_dir),
                                     read_contracts(spark, tables_dir))


def top_miners_by_block_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ranked report lines and return them parsed back, in rank order."""
    top = top_miners_by_block_size(read_blocks(spark, tables_dir))
    return write_and_read_ranked(top, "miner", "total_size", scratch_dir(spark, "top_miners"))


def post_fork_top_recipients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_fork_top_recipients(read_transactions(spark, tables_dir))


def pre_fork_top_recipients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pre_fork_top_recipients(read_transactions(spark, tables_dir))


def fork_recipient_shift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fork_recipient_shift(read_transactions(spark, tables_dir))


def top_senders_by_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_senders_by_value(read_transactions(spark, tables_dir))


def top_address_pairs_by_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_address_pairs_by_value(read_transactions(spark, tables_dir))


def monthly_top_recipients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_top_recipients(read_transactions(spark, tables_dir))


def monthly_value_gini_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_value_gini(read_transactions(spark, tables_dir))
