"""Gas price series: monthly means, exact lower medians, outliers and
approximate quantiles.

The exact median never orders a whole month: a first pass counts prices per
(month, log-scale bucket) and finds the bucket that holds rank ceil(n/2);
a second pass orders only the distinct prices inside that bucket
(``ledgerlens.operators.quantiles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_label
from ledgerlens.operators import exact_mean, top_k
from ledgerlens.operators.quantiles import lower_quantile
from ledgerlens.plans.common import with_month
from ledgerlens.sources import read_transactions


def _priced(tx: DataFrame) -> DataFrame:
    return with_month(tx).where(F.col("m").isNotNull() & F.col("gas_price").isNotNull())


def monthly_avg_gas_price(tx: DataFrame) -> DataFrame:
    """Unweighted mean gas price per month, zero prices included."""
    return (_priced(tx).groupBy("m").agg(exact_mean("gas_price").alias("avg_gas_price"))
            .select(month_label("m").alias("month"), "avg_gas_price"))


def _monthly_lower_median(tx: DataFrame) -> DataFrame:
    """(m, n, median_price) with the lower median of each month's prices."""
    return lower_quantile(_priced(tx), ["m"], "gas_price", 0.5, "median_price")


def monthly_median_gas_price(tx: DataFrame) -> DataFrame:
    """Exact lower median gas price per UTC month, with the number of prices."""
    return (_monthly_lower_median(tx)
            .select(month_label("m").alias("month"), "n", "median_price"))


def gas_price_outliers(tx: DataFrame, factor: int = 10) -> DataFrame:
    """Rows priced above ``factor`` times their month's lower median.

    The median table has one row per month, a size bounded by the calendar,
    so the join back to the rows is broadcast without a shuffle of ``tx``.
    """
    medians = _monthly_lower_median(tx).select("m", "median_price")
    rows = _priced(tx).join(F.broadcast(medians), "m", "inner")
    out = rows.where(F.col("gas_price").cast("decimal(38,0)")
                     > F.col("median_price").cast("decimal(38,0)") * factor)
    ratio = F.when(F.col("median_price") != 0,
                   F.col("gas_price").cast("double") / F.col("median_price").cast("double"))
    return out.select("tx_hash", month_label("m").alias("month"), "gas_price",
                      "median_price", ratio.alias("ratio"))


def approx_monthly_gas_price_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 per month from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per month and task, so the
    cost does not grow with the number of rows of a month; the rank error is
    at most n/accuracy.
    """
    q = F.percentile_approx("gas_price", [0.5, 0.9, 0.99], accuracy)
    per = _priced(tx).groupBy("m").agg(q.alias("q"))
    return per.select(month_label("m").alias("month"),
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def monthly_fee_ceiling(tx: DataFrame) -> DataFrame:
    """Per month, the exact sum and mean of gas × gas_price: the largest fee
    senders authorised (the export holds the gas allowance, not gas used)."""
    fee = F.col("gas").cast("decimal(38,0)") * F.col("gas_price").cast("decimal(38,0)")
    rows = _priced(tx).where(F.col("gas").isNotNull()).withColumn("fee", fee.cast("decimal(38,0)"))
    return (rows.groupBy("m").agg(F.count(F.lit(1)).alias("tx_count"),
                                  F.sum("fee").alias("fee_ceiling"),
                                  exact_mean("fee").alias("avg_fee_ceiling"))
            .select(month_label("m").alias("month"), "tx_count", "fee_ceiling", "avg_fee_ceiling"))


def top_gas_spenders(tx: DataFrame, k: int = 10) -> DataFrame:
    """Senders ranked by the exact sum of gas × gas_price they authorised,
    with their rows; ties by address ascending."""
    fee = (F.col("gas").cast("decimal(38,0)") * F.col("gas_price").cast("decimal(38,0)")
           ).cast("decimal(38,0)")
    per = (tx.where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull())
           .groupBy(F.col("from_address").alias("address"))
           .agg(F.sum(fee).alias("fee_ceiling"), F.count(F.lit(1)).alias("tx_count")))
    return top_k(per, "fee_ceiling", ["address"], k)


def monthly_avg_gas_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_avg_gas_price(read_transactions(spark, tables_dir))


def monthly_median_gas_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_median_gas_price(read_transactions(spark, tables_dir))


def gas_price_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gas_price_outliers(read_transactions(spark, tables_dir))


def approx_monthly_gas_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_monthly_gas_price_quantiles(read_transactions(spark, tables_dir))


def monthly_fee_ceiling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_fee_ceiling(read_transactions(spark, tables_dir))


def top_gas_spenders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_gas_spenders(read_transactions(spark, tables_dir))
