"""Block analyses: one row per height, mining shares and concentration,
gas use, empty blocks, intervals, version conflicts and cross-table checks.

Repeated rows of a height collapse to the row with the greatest
``(block_ts, gas_used, block_hash)``, NULL ``gas_used`` lowest, as a
partial/final aggregate (no window over all blocks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_label, utc_day
from ledgerlens.operators import (
    contract_blocks, exact_mean, keep_nonzero, one_row_per_key, with_previous,
)
from ledgerlens.plans.common import with_month
from ledgerlens.sources import read_blocks, read_contracts, read_transactions

BLOCK_ORDER = ["block_ts", "gas_used", "block_hash"]


def one_block_per_height(blocks: DataFrame) -> DataFrame:
    """One row per block_number with all columns and ``copies``."""
    return one_row_per_key(blocks, "block_number", BLOCK_ORDER, count_col="copies")


def _collapsed(blocks: DataFrame, *cols: str) -> DataFrame:
    """One row per height carrying only ``cols`` (plus the ordering keys).

    Rows equal in ``block_hash`` are copies, so the ordering keys decide the
    surviving row and the other columns need not travel through the shuffle.
    """
    keep = ["block_number"] + BLOCK_ORDER + [c for c in cols if c not in BLOCK_ORDER]
    return with_month(one_row_per_key(blocks.select(*keep), "block_number", BLOCK_ORDER))


def monthly_block_gas_utilization(blocks: DataFrame) -> DataFrame:
    """Monthly count, mean and maximum of gas used over gas limit per height."""
    rows = _collapsed(blocks, "gas_limit").where(F.col("m").isNotNull() & F.col("gas_used").isNotNull()
                                    & (F.col("gas_limit") > 0))
    util = F.col("gas_used").cast("double") / F.col("gas_limit").cast("double")
    # The mean sums ratios as decimals (18 places) so the result does not
    # depend on the order in which partitions are combined; sums have room for
    # 20 digits before the point.
    exact = util.cast("decimal(28,18)")
    return (rows.groupBy("m").agg(F.count(F.lit(1)).alias("blocks"),
                                  (F.sum(exact).cast("double") / F.count(F.lit(1)))
                                  .alias("avg_utilization"),
                                  F.max(util).alias("max_utilization"))
            .select(month_label("m").alias("month"), "blocks", "avg_utilization",
                    "max_utilization"))


def monthly_empty_block_share(blocks: DataFrame) -> DataFrame:
    """Monthly share of heights whose block carried no transactions."""
    rows = _collapsed(blocks, "tx_count").where(F.col("m").isNotNull())
    agg = rows.groupBy("m").agg(F.count(F.lit(1)).alias("blocks"),
                                F.count(F.when(F.col("tx_count") == 0, 1)).alias("empty_blocks"))
    return agg.select(month_label("m").alias("month"), "blocks", "empty_blocks",
                      (F.col("empty_blocks") / F.col("blocks")).alias("empty_share"))


def miner_monthly_share(blocks: DataFrame) -> DataFrame:
    """Per month and miner: heights mined, share of the month and rank.

    The window runs over the (month, miner) aggregate, so each month holds
    one row per distinct miner of that month.
    """
    rows = _collapsed(blocks, "miner").where(F.col("m").isNotNull())
    per = rows.groupBy("m", "miner").agg(F.count(F.lit(1)).alias("blocks"))
    month = Window.partitionBy("m")
    ranked = Window.partitionBy("m").orderBy(F.col("blocks").desc(), F.col("miner").asc_nulls_first())
    return per.select(month_label("m").alias("month"), "miner", "blocks",
                      (F.col("blocks") / F.sum("blocks").over(month)).alias("share"),
                      F.row_number().over(ranked).cast("int").alias("rank"))


def miner_concentration(blocks: DataFrame, top: int = 5) -> DataFrame:
    """Monthly mining concentration: miners, top-1 and top-5 share, Herfindahl index.

    Shares come from integer block counts (sum of squares over the squared
    total), so no floating-point sum depends on partition order.
    """
    shares = miner_monthly_share(blocks)
    b = F.col("blocks").cast("decimal(38,0)")
    agg = shares.groupBy("month").agg(
        F.count(F.lit(1)).alias("miners"), F.sum("blocks").alias("_total"),
        F.max("blocks").alias("_top1"),
        F.sum(F.when(F.col("rank") <= top, F.col("blocks")).otherwise(0)).alias("_top"),
        F.sum(b * b).alias("_squares"))
    total = F.col("_total").cast("double")
    return agg.select("month", "miners", (F.col("_top1") / total).alias("top1_share"),
                      (F.col("_top") / total).alias("top5_share"),
                      (F.col("_squares").cast("double") / (total * total)).alias("hhi"))


def block_interval_stats(blocks: DataFrame) -> DataFrame:
    """Monthly count, mean and extremes of the gap to the previous height."""
    heights = _collapsed(blocks).select("block_number", "block_ts")
    linked = with_previous(heights, "block_number", ["block_ts"])
    rows = with_month(linked.where(F.col("prev_block_number").isNotNull()))
    rows = rows.where(F.col("m").isNotNull()).withColumn(
        "interval", F.col("block_ts") - F.col("prev_block_ts"))
    return (rows.groupBy("m").agg(F.count(F.lit(1)).alias("intervals"),
                                  exact_mean("interval").alias("avg_interval"),
                                  F.min("interval").alias("min_interval"),
                                  F.max("interval").alias("max_interval"))
            .select(month_label("m").alias("month"), "intervals", "avg_interval",
                    "min_interval", "max_interval"))


def block_version_conflicts(blocks: DataFrame) -> DataFrame:
    """Heights exported with two or more distinct hashes."""
    per = blocks.groupBy("block_number").agg(
        F.size(F.collect_set("block_hash")).cast("bigint").alias("versions"),
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("miner")).alias("miners"),
        F.min("block_ts").alias("min_ts"), F.max("block_ts").alias("max_ts"))
    return per.where(F.col("versions") >= 2)


def block_tx_count_check(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Declared transaction count of each block version against delivered hashes."""
    declared = (blocks.groupBy("block_number", "block_hash")
                .agg(F.first("tx_count").alias("declared")))
    delivered = (tx.select("block_number", "tx_hash").distinct()
                 .groupBy("block_number").agg(F.count("tx_hash").alias("delivered")))
    joined = declared.join(delivered, "block_number", "left").withColumn(
        "delivered", F.coalesce("delivered", F.lit(0)))
    status = (F.when(F.col("delivered") == F.col("declared"), "match")
              .when(F.col("delivered") < F.col("declared"), "missing").otherwise("extra"))
    return joined.select("block_number", "block_hash", "declared", "delivered",
                         status.alias("status"))


def missing_blocks(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Heights referenced by transactions but absent from the block export."""
    refs = tx.groupBy("block_number").agg(F.count(F.lit(1)).alias("tx_rows"))
    return refs.join(blocks.select("block_number"), "block_number", "left_anti")


def orphan_contracts(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Contract (address, block text) pairs that name no exported block."""
    pairs = contracts.groupBy("address", "block_number").agg(F.count(F.lit(1)).alias("rows"))
    texts = blocks.select(F.col("block_number").cast("string").alias("block_text"))
    orphans = pairs.join(texts, pairs["block_number"] == texts["block_text"], "left_anti")
    return orphans.select("address", "block_number", "rows",
                          F.when(F.col("block_number").isNull(), "null")
                          .otherwise("no_block").alias("reason"))


def _contract_block_monthly_mean(blocks: DataFrame, contracts: DataFrame, measure: str,
                                 out: str) -> DataFrame:
    named = contract_blocks(blocks, contracts).where(F.col(measure).isNotNull())
    best = (named.groupBy("block_number")
            .agg(F.max(F.struct("block_ts", measure)).alias("b"))
            .select(F.col("b.block_ts").alias("block_ts"), F.col(f"b.{measure}").alias(measure)))
    rows = with_month(keep_nonzero(best, measure)).where(F.col("m").isNotNull())
    return (rows.groupBy("m").agg(exact_mean(measure).alias(out))
            .select(month_label("m").alias("month"), out))


def contract_block_monthly_avg_difficulty(blocks: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly mean difficulty of contract-creating blocks, each height once."""
    return _contract_block_monthly_mean(blocks, contracts, "difficulty", "avg_difficulty")


def contract_block_monthly_avg_gas_used(blocks: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly mean gas used by contract-creating blocks, each height once."""
    return _contract_block_monthly_mean(blocks, contracts, "gas_used", "avg_gas_used")


def daily_block_stats(blocks: DataFrame) -> DataFrame:
    """Per UTC day over collapsed heights: blocks, distinct miners, exact
    mean difficulty and gas used (non-NULL values), transactions carried."""
    rows = (_collapsed(blocks, "miner", "difficulty", "tx_count")
            .withColumn("day", utc_day("block_ts")).where(F.col("day").isNotNull()))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("blocks"), F.countDistinct("miner").alias("miners"),
        exact_mean("difficulty").alias("avg_difficulty"), exact_mean("gas_used").alias("avg_gas_used"),
        F.sum("tx_count").cast("bigint").alias("tx_count"))


def one_block_per_height_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_block_per_height(read_blocks(spark, tables_dir))


def monthly_block_gas_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_block_gas_utilization(read_blocks(spark, tables_dir))


def monthly_empty_block_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_empty_block_share(read_blocks(spark, tables_dir))


def miner_monthly_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return miner_monthly_share(read_blocks(spark, tables_dir))


def miner_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return miner_concentration(read_blocks(spark, tables_dir))


def block_interval_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_interval_stats(read_blocks(spark, tables_dir))


def block_version_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_version_conflicts(read_blocks(spark, tables_dir))


def block_tx_count_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_tx_count_check(read_blocks(spark, tables_dir), read_transactions(spark, tables_dir))


def missing_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_blocks(read_transactions(spark, tables_dir), read_blocks(spark, tables_dir))


def orphan_contracts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_contracts(read_contracts(spark, tables_dir), read_blocks(spark, tables_dir))


def contract_block_monthly_avg_difficulty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_block_monthly_avg_difficulty(read_blocks(spark, tables_dir),
                                                 read_contracts(spark, tables_dir))


def contract_block_monthly_avg_gas_used_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_block_monthly_avg_gas_used(read_blocks(spark, tables_dir),
                                               read_contracts(spark, tables_dir))


def daily_block_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_block_stats(read_blocks(spark, tables_dir))
