"""Who deals with whom: shared payers, money that comes back, and tight groups of addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.components import graph_width, numbered
from ledgerlens.operators.lookup import lookup
from ledgerlens.plans.common import with_amount
from ledgerlens.session import cut_lineage, shuffle_width
from ledgerlens.sources import read_scam_reports, read_transactions

EXACT = "decimal(38,0)"
#: Addresses of one payer that meet in one group when shared payers are counted.
PAIR_BLOCK = 256


def _paid(tx: DataFrame) -> DataFrame:
    return with_amount(tx).where((F.col("amount") > 0) & F.col("from_address").isNotNull()
                                 & F.col("to_address").isNotNull())


def linked_scam_addresses(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Pairs of reported addresses with payers in common, and how much their payers overlap.

    A payer of d reported addresses links up to d² / 2 pairs.  Its addresses are dealt into
    blocks that meet two at a time, so those pairs spread over many tasks.
    """
    pairs = _paid(tx).select(F.col("from_address").alias("payer"), F.col("to_address").alias("address")).distinct()
    edges = cut_lineage(pairs.join(scams.select("address"), "address", "left_semi"))
    payers = edges.groupBy("address").agg(F.count("*").alias("payers"))
    blocks = edges.groupBy("payer").agg(F.count("*").alias("n")).where("n > 1").select(
        "payer", F.ceil(F.col("n") / PAIR_BLOCK).cast("int").alias("blocks"))
    dealt = edges.join(blocks, "payer").withColumn("own", F.pmod(F.xxhash64("address"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    a = dealt.select("payer", F.col("own").alias("i"), F.col("other").alias("j"), F.col("address").alias("address_a"))
    b = dealt.select("payer", F.col("other").alias("i"), F.col("own").alias("j"), F.col("address").alias("address_b"))
    shared = a.join(b, ["payer", "i", "j"]).where("address_a < address_b").groupBy("address_a", "address_b").agg(
        F.count("*").alias("shared"))
    both = shared.join(payers.toDF("address_a", "payers_a"), "address_a").join(payers.toDF("address_b", "payers_b"), "address_b")
    return both.select("address_a", "address_b", "shared", "payers_a", "payers_b",
                       (F.col("shared") / (F.col("payers_a") + F.col("payers_b") - F.col("shared"))).alias("similarity"))


def wash_trading_pairs(tx: DataFrame) -> DataFrame:
    """Addresses that send money back and forth, or to themselves, and how evenly it returns."""
    sent = _paid(tx).where("to_address != ''").groupBy("from_address", "to_address").agg(
        F.sum("amount").alias("sent"), F.count("*").alias("n"), F.min("block_ts").alias("first"), F.max("block_ts").alias("last"))
    a, b = F.least("from_address", "to_address"), F.greatest("from_address", "to_address")
    per = sent.groupBy(a.alias("address_a"), b.alias("address_b")).agg(
        F.sum(F.when(F.col("from_address") == a, F.col("sent"))).cast(EXACT).alias("sent_ab"),
        F.sum(F.when(F.col("to_address") == a, F.col("sent"))).cast(EXACT).alias("sent_ba"),
        F.sum("n").alias("payments"), F.min("first").alias("first_ts"), F.max("last").alias("last_ts"))
    returned = F.least("sent_ab", "sent_ba").cast("double") / F.greatest("sent_ab", "sent_ba").cast("double")
    return per.where("sent_ab is not null and sent_ba is not null").select(
        "address_a", "address_b", "sent_ab", "sent_ba", "payments", returned.alias("returned_share"), "first_ts", "last_ts")


def circular_payments(tx: DataFrame) -> DataFrame:
    """Loops of three addresses through which money returns to its sender.

    Each link is listed at its end with fewer links, so a hub's links are spread over its
    partners and no address has more than the square root of twice all links.
    """
    sent = _paid(tx).where("to_address != '' and from_address != to_address").groupBy("from_address", "to_address").agg(
        F.sum("amount").cast(EXACT).alias("sent"))
    # Money only goes round through addresses that both pay and are paid.
    paid, pays = sent.select(F.col("to_address").alias("x")), sent.select(F.col("from_address").alias("x"))
    sent = cut_lineage(sent.join(paid, F.col("from_address") == F.col("x"), "left_semi")
                       .join(pays, F.col("to_address") == F.col("x"), "left_semi"))
    low, high = F.least("from_address", "to_address"), F.greatest("from_address", "to_address")
    up = F.col("from_address") == low
    links = sent.groupBy(low.alias("a"), high.alias("b")).agg(
        F.max(F.when(up, F.col("sent"))).alias("ab"), F.max(F.when(~up, F.col("sent"))).alias("ba"))
    degree = links.select(F.explode(F.array("a", "b")).alias("x")).groupBy("x").agg(F.count("*").alias("d"))
    ranked = links.join(degree.toDF("a", "da"), "a").join(degree.toDF("b", "db"), "b")
    first = F.struct("da", "a") <= F.struct("db", "b")
    pick = lambda c, d: F.when(first, F.col(c)).otherwise(F.col(d))
    edges = cut_lineage(ranked.select(
        pick("a", "b").alias("u"), pick("b", "a").alias("v"), pick("db", "da").alias("dv"),
        pick("ab", "ba").alias("out"), pick("ba", "ab").alias("back")))
    side = edges.toDF("u", "w", "dw", "uw", "wu")
    wedge = edges.toDF("u", "v", "dv", "uv", "vu").join(side, "u").where(F.struct("dv", "v") < F.struct("dw", "w"))
    closed = wedge.join(edges.select(F.col("u").alias("v"), F.col("v").alias("w"), F.col("out").alias("vw"),
                                     F.col("back").alias("wv")), ["v", "w"])
    loop = lambda *steps: F.array(*[F.struct(F.col(a).alias("payer"), F.col(s).alias("sent")) for a, s in steps])
    loops = closed.select(F.explode(F.array(loop(("u", "uv"), ("v", "vw"), ("w", "wu")),
                                            loop(("u", "uw"), ("w", "wv"), ("v", "vu")))).alias("s")).where(
        F.forall("s", lambda step: step["sent"].isNotNull()))
    start = F.array_position(F.transform("s", lambda step: step["payer"]), F.array_min(F.transform("s", lambda step: step["payer"])))
    turned = loops.select(F.concat("s", "s").alias("twice"), start.alias("at")).select(
        F.slice("twice", F.col("at").cast("int"), 3).alias("s"))
    sums = [F.col("s")[i]["sent"] for i in range(3)]
    return turned.select(*[F.col("s")[i]["payer"].alias(f"address_{c}") for i, c in enumerate("abc")],
                         *[s.alias(f"sent_{c}") for s, c in zip(sums, ("ab", "bc", "ca"))], F.least(*sums).alias("circulated"))


def address_core_numbers(tx: DataFrame, max_rounds: int = 500) -> DataFrame:
    """Links of each address, and the deepest core of the transfer graph that it belongs to.

    Every address starts with its number of links.  In each round it drops to the largest k
    for which k of its partners stand at k or more, until nothing changes (Montresor et al.,
    "Distributed k-Core Decomposition").  After the first round only addresses that a partner
    has dropped below are looked at again.  Raises RuntimeError if cores still change after
    ``max_rounds``.
    """
    spark = tx.sparkSession
    a, b = F.least("from_address", "to_address"), F.greatest("from_address", "to_address")
    names, links = numbered(tx.where("from_address != to_address and to_address != ''").select(
        a.alias("u"), b.alias("v")).distinct())
    total = 2 * links.count()
    width = graph_width(total)
    with shuffle_width(spark, width):
        # Kept with this layout, so that rounds pick the links of some addresses without moving the others.
        edges = links.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias(
            "e")).select(F.col("e.u").alias("node"), F.col("e.v").alias("partner")).repartition(width, "node").persist()
        cores = cut_lineage(edges.groupBy("node").agg(F.count("*").alias("links")).withColumn("core", F.col("links")))
        falling = Window.partitionBy("node").orderBy(F.desc("level"))
        near = edges
        for _ in range(max_rounds if total else 0):
            # Partners that stand alike are counted together, so a hub is a few rows.
            levels = lookup(near, cores.select(F.col("node").alias("partner"), "links", F.col("core").alias("level")),
                            "partner", "links", "node", total=total)
            counts = levels.groupBy("node", "level").agg(F.count("*").alias("n"))
            reached = counts.withColumn("above", F.sum("n").over(falling)).groupBy("node").agg(
                F.max(F.least("level", "above")).alias("now"))
            fallen = cut_lineage(cores.join(reached, "node").where("now < core").select("node", "core", "now"))
            if fallen.isEmpty():
                break
            cores = cut_lineage(cores.join(fallen.select("node", "now"), "node", "left").select(
                "node", "links", F.coalesce("now", "core").alias("core")))
            felt = edges.join(fallen, "node").groupBy(F.col("partner").alias("node")).agg(
                F.min("now").alias("low"), F.max("core").alias("high"))
            due = cut_lineage(cores.join(felt, "node").where("core > low and core <= high").select("node"))
            near = edges.join(due, "node", "left_semi")
        else:
            if total:
                raise RuntimeError(f"cores still change after {max_rounds} rounds")
        found = cut_lineage(names.join(cores, names["id"] == cores["node"]).select(
            names["node"].alias("address"), "links", "core"))
        edges.unpersist()
    return found


# ------------------------------------------------------------- job wrappers

def linked_scam_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linked_scam_addresses(read_transactions(spark, tables_dir), read_scam_reports(spark, tables_dir))


def wash_trading_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wash_trading_pairs(read_transactions(spark, tables_dir))


def circular_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return circular_payments(read_transactions(spark, tables_dir))


def address_core_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_core_numbers(read_transactions(spark, tables_dir))
