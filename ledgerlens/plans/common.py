"""Column derivations shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_start, parse_amount, utc_day


def with_amount(tx: DataFrame, name: str = "amount") -> DataFrame:
    """Add the exact amount parsed from ``value`` (NULL when invalid)."""
    return tx.withColumn(name, parse_amount("value"))


def with_month(df: DataFrame, ts: str = "block_ts", name: str = "m") -> DataFrame:
    """Add the UTC month start of ``ts`` (NULL when absent or out of range)."""
    return df.withColumn(name, month_start(ts))


def with_day(df: DataFrame, ts: str = "block_ts", name: str = "day") -> DataFrame:
    return df.withColumn(name, utc_day(ts))


def address_roles(tx: DataFrame, *extra: str) -> DataFrame:
    """One row per (transaction, role): the sender always, the recipient when
    it is neither NULL nor ''.  Columns: address, is_sender, is_recipient and
    any ``extra`` columns.  Built with one scan (explode), not a union.
    """
    sender = F.struct(F.col("from_address").alias("address"),
                      F.lit(1).alias("is_sender"), F.lit(0).alias("is_recipient"),
                      *[F.col(c) for c in extra])
    to = F.col("to_address")
    recipient = F.struct(F.when(to != "", to).alias("address"),
                         F.lit(0).alias("is_sender"), F.lit(1).alias("is_recipient"),
                         *[F.col(c) for c in extra])
    exploded = tx.select(F.explode(F.array(sender, recipient)).alias("r")).select("r.*")
    return exploded.where(F.col("address").isNotNull())
