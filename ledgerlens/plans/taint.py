"""How much of the money that addresses received comes from reported scams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.components import graph_width
from ledgerlens.operators.sequence import with_earlier_least, with_earlier_totals
from ledgerlens.plans.common import with_amount
from ledgerlens.session import cut_lineage, shuffle_width
from ledgerlens.sources import read_scam_reports, read_table

#: Transfers in one range of the ledger; an address with more is spread over several tasks.
RANGE_ROWS = 500_000
#: Largest exponent of a weight, so that weights stay within the range of doubles.
STEP = 300


def _accounts(transfers: DataFrame, width: int) -> DataFrame:
    """Each transfer with the share of the sender's balance it takes, and its place in both accounts.

    A place is (address, spell, decay): a spell ends when the whole balance is spent, and
    exp(decay) is what later sends left of money that was there from the start.
    """
    event = lambda who, sent: F.struct(F.col(who).alias("address"), F.lit(sent).alias("sent"),
                                       (2 * F.col("transfer_id") + (0 if sent else 1)).alias("at"))
    events = transfers.select("transfer_id", "amount", F.explode(F.array(
        event("from_address", True), event("to_address", False))).alias("e")).select("transfer_id", "amount", "e.*")
    # The balance is the running sum above its lowest point so far: what was lacking came from outside.
    change = F.when(F.col("sent"), -F.col("amount")).otherwise(F.col("amount"))
    summed = with_earlier_totals(events, "at", ["address"], {"sum": change}, width)
    lowest = with_earlier_least(summed, "at", ["address"], {"low": F.col("sum")}, width)
    balance = F.col("sum") - F.least("sum", "low")
    spent = lowest.withColumn("balance", balance).withColumn("left", F.greatest(
        F.col("balance") - F.col("amount"), F.lit(0)).cast("double") / F.nullif(F.col("balance").cast("double"), F.lit(0.0)))
    taken = F.least("balance", "amount").cast("double") / F.nullif(F.col("balance").cast("double"), F.lit(0.0))
    all_spent = F.col("sent") & (F.coalesce("left", F.lit(0.0)) == 0)
    placed = with_earlier_totals(spent.withColumn("taken", F.coalesce(taken, F.lit(0.0))), "at", ["address"], {
        "spell": F.when(all_spent, 1).otherwise(0),
        "decay": F.when(F.col("sent") & ~all_spent, F.log("left")).otherwise(0.0)}, width)
    place = F.struct("address", "spell", "decay", "at")
    return placed.groupBy("transfer_id").agg(
        F.max("amount").alias("amount"), F.max(F.when(F.col("sent"), F.col("taken"))).alias("taken"),
        F.max(F.when(F.col("sent"), place)).alias("sender"), F.max(F.when(~F.col("sent"), place)).alias("recipient"))


def tainted_funds(flows: DataFrame, scams: DataFrame) -> DataFrame:
    """What part of the money each address received comes from reported scams, over any number of hands.

    All money that a reported address sends is tainted.  Other addresses pass taint on in
    proportion to their balance at that moment; what a balance lacks comes from outside,
    untainted.  Transfers count in the order of ``transfer_id``, each id once.

    Balances do not depend on taint, so they are found first.  Taint then moves on by one
    hand per round, until none is passed on any more.
    """
    parts = graph_width(flows.count())
    with shuffle_width(flows.sparkSession, parts):
        paid = with_amount(flows).where("amount > 0 and from_address is not null and to_address != ''")
        transfers = cut_lineage(paid.dropDuplicates(["transfer_id"]).select(
            "transfer_id", "from_address", "to_address", "amount"))
        first, last, n = transfers.agg(F.min("transfer_id"), F.max("transfer_id"), F.count("*")).first()
        width = max(1, 2 * (last - first + 1) * RANGE_ROWS // n) if n else 1
        reported = scams.select(F.col("address").alias("reported")).distinct()
        accounts = cut_lineage(_accounts(transfers, width).join(reported, F.col("sender.address") == F.col("reported"), "left"))
        moved = accounts.where("reported is not null").select("recipient", F.col("amount").cast("double").alias("taint"))
        account = ["address", "spell", "step"]
        # Kept by account, so that each round moves only the arrivals, and none of them through the driver.
        sends = accounts.where("reported is null and taken > 0").select(
            "sender.*", "recipient", "taken", F.floor(-F.col("decay") / STEP).alias("step")).repartition(parts, *account).persist()
        rounds = []
        while True:
            moved = cut_lineage(moved)
            if moved.isEmpty():
                break
            rounds.append(moved)
            # Sends up to one step later still feel an arrival; beyond that, less than exp(-STEP) of it is left.
            arrived = moved.select("recipient.*", "taint", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn(
                "step", F.floor(-F.col("decay") / STEP) + F.col("later"))
            touched = sends.join(arrived.select(*account).distinct().hint("merge"), account, "left_semi")
            both = touched.unionByName(arrived.drop("later"), allowMissingColumns=True)
            weight = F.exp(-F.col("decay") - STEP * F.col("step"))
            held = with_earlier_totals(both, "at", account, {"held": F.col("taint") * weight}, width)
            moved = held.where("taken is not null and held > 0").select(
                "recipient", (F.col("taken") * F.col("held") / weight).alias("taint"))
        sends.unpersist()
    tainted = reduce(DataFrame.union, rounds, moved).groupBy(F.col("recipient.address").alias("address")).agg(
        F.sum("taint").alias("tainted"))
    received = transfers.groupBy(F.col("to_address").alias("address")).agg(F.sum("amount").cast("decimal(38,0)").alias("received"))
    return received.join(tainted, "address").join(reported, F.col("address") == F.col("reported"), "left_anti").select(
        "address", "received", "tainted", (F.col("tainted") / F.col("received").cast("double")).alias("tainted_share"))


def tainted_funds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tainted_funds(read_table(spark, tables_dir, "ledger_flows"), read_scam_reports(spark, tables_dir))
