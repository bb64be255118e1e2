"""Learned views of address behaviour with Spark ML: a scam-likelihood
score trained on the scam list, and behavioural clusters.

Features are per-address aggregates of the transfer history, computed in
one pass over the sender and recipient roles; model fitting and scoring run
distributed in Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.lookup import FREQUENT_SHARE
from ledgerlens.plans.common import with_amount
from ledgerlens.session import cut_lineage, shuffle_width
from ledgerlens.sources import read_blocks, read_scam_reports, read_transactions

FEATURES = ["in_n", "in_senders", "sender_ratio", "in_value", "in_mean", "in_zero_share",
            "out_n", "out_recipients", "out_value", "has_out", "span_days", "in_gas_price"]

#: Pairs of addresses that one task sums up per address.
PAIRS_PER_TASK = 100_000


def _signed_log(c):
    """sign(x) * log(1 + |x|): finite for every value, including the
    negative amounts the export may hold."""
    return F.signum(c) * F.log1p(F.abs(c))


def _latest(name: str) -> Column:
    """The largest value of a column, for sums that also count counterparties.

    Spark sorts rows by key for a maximum of structs, and then holds the sums of one key
    at a time.  Hashed, the sketches of all addresses of a task stay in memory, 3 KB each.
    """
    return F.max(F.struct(name))[name]


def _per_address(pairs: DataFrame, side: str, sums: list[Column]) -> DataFrame:
    """``sums`` over the pairs of each address on one side, as ``address`` and their names.

    All pairs of an address meet in one task, except for the few addresses with a large
    share of all pairs: those are summed up where their pairs lie, and then joined.
    """
    total = pairs.count()
    parts = max(8, -(-total // PAIRS_PER_TASK))
    frequent = cut_lineage(pairs.groupBy(F.col(side).alias("_frequent")).agg(F.count(F.lit(1)).alias("_n"))
                           .where(F.col("_n") > max(total * FREQUENT_SHARE, PAIRS_PER_TASK // 10)).select("_frequent"))
    among = F.col(side).eqNullSafe(F.col("_frequent"))
    summed = lambda rows: rows.groupBy(F.col(side).alias("address")).agg(*sums)
    others = summed(pairs.join(F.broadcast(frequent), among, "left_anti").repartition(parts, side))
    if frequent.isEmpty():
        return others
    large = cut_lineage(summed(pairs.join(F.broadcast(frequent), among, "left_semi")))
    return others.union(large.repartition(parts, "address"))


def address_features(tx: DataFrame) -> DataFrame:
    """Per-address behaviour: incoming and outgoing counts, amounts,
    counterparties, timing and prices, log-scaled where heavy-tailed."""
    rows = with_amount(tx).withColumn("amt", F.coalesce(F.col("amount").cast("double"), F.lit(0.0)))
    to = F.col("to_address")
    with shuffle_width(tx.sparkSession, max(8, -(-tx.count() // PAIRS_PER_TASK))):
        pairs = cut_lineage(rows.groupBy("from_address", "to_address").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amt").alias("v"),
            F.count(F.when(F.col("amt") == 0, 1)).alias("zeros"),
            F.min("block_ts").alias("first"), F.max("block_ts").alias("last"),
            F.sum(F.col("gas_price").cast("double")).alias("gp"), F.count("gas_price").alias("gp_n")))
    incoming = _per_address(pairs.where(to.isNotNull() & (to != "")), "to_address", [
        F.sum("n").alias("n_in"),
        F.approx_count_distinct("from_address", 0.02).alias("senders"),
        F.sum("v").alias("v_in"),
        (F.sum("zeros") / F.sum("n")).alias("zero_share"),
        F.min("first").alias("f_in"), _latest("last").alias("l_in"),
        (F.sum("gp") / F.nullif(F.sum("gp_n"), F.lit(0))).alias("gp_in")])
    outgoing = _per_address(pairs, "from_address", [
        F.sum("n").alias("n_out"),
        F.approx_count_distinct("to_address", 0.02).alias("recipients"),
        F.sum("v").alias("v_out"),
        F.min("first").alias("f_out"), _latest("last").alias("l_out")])
    both = incoming.join(outgoing, "address", "full")
    z = F.lit(0.0)
    n_in = F.coalesce(F.col("n_in").cast("double"), z)
    span = (F.greatest("l_in", "l_out") - F.least("f_in", "f_out")) / 86400.0
    return both.select(
        "address",
        F.log1p(n_in).alias("in_n"),
        F.log1p(F.coalesce(F.col("senders").cast("double"), z)).alias("in_senders"),
        F.when(n_in > 0, F.col("senders") / n_in).otherwise(z).alias("sender_ratio"),
        _signed_log(F.coalesce(F.col("v_in"), z) / 1e18).alias("in_value"),
        F.when(n_in > 0, _signed_log(F.col("v_in") / n_in / 1e18)).otherwise(z).alias("in_mean"),
        F.coalesce("zero_share", z).alias("in_zero_share"),
        F.log1p(F.coalesce(F.col("n_out").cast("double"), z)).alias("out_n"),
        F.log1p(F.coalesce(F.col("recipients").cast("double"), z)).alias("out_recipients"),
        _signed_log(F.coalesce(F.col("v_out"), z) / 1e18).alias("out_value"),
        F.when(F.col("n_out") > 0, 1.0).otherwise(z).alias("has_out"),
        F.log1p(F.greatest(F.coalesce(span, z), z)).alias("span_days"),
        F.log1p(F.coalesce(F.col("gp_in"), z) / 1e9).alias("in_gas_price"),
        F.coalesce(F.col("n_in"), F.lit(0)).alias("rows_in"))


def scam_address_classifier(tx: DataFrame, scams: DataFrame, min_rows: int = 5) -> DataFrame:
    """Score recipients (at least ``min_rows`` rows) by scam likelihood.

    Candidates whose address ends in 0-9 or a-b form the training split;
    the model sees only their labels.  Logistic regression on standardised
    behaviour features, with class weights balancing the rare positives.
    """
    reported = scams.select("address").distinct().withColumn("reported", F.lit(1))
    feats = address_features(tx).where(F.col("rows_in") >= min_rows)
    split = F.when(F.substring("address", -1, 1).rlike("^[0-9ab]$"), "train").otherwise("test")
    cands = (feats.join(reported, "address", "left")
             .select("*", F.coalesce("reported", F.lit(0)).cast("int").alias("label"),
                     split.alias("split")).drop("reported"))
    # Several passes read the candidates (label rate, scaler, model, scoring):
    # materialise them once in the shared checkpoint folder.
    cands = cut_lineage(cands)
    train = cands.where(F.col("split") == "train")
    pos = train.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
    weight = F.when(F.col("label") == 1, 0.5 / max(pos, 1e-9)).otherwise(0.5 / max(1 - pos, 1e-9))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                           regParam=0.01, maxIter=100)])
    model = pipeline.fit(train.withColumn("w", weight))
    scored = model.transform(cands)
    return scored.select("address", "split", "label",
                         vector_to_array("probability")[1].alias("score"))


def address_behaviour_clusters(tx: DataFrame, blocks: DataFrame, k: int = 6,
                               seed: int = 7) -> DataFrame:
    """K-means clusters of addresses by transfer behaviour and mining.

    Adds the number of blocks an address mined, so miner payout addresses
    separate from exchanges (many counterparties both ways) and bots (many
    rows to few counterparties).
    """
    mined = blocks.groupBy(F.col("miner").alias("address")).agg(
        F.log1p(F.count(F.lit(1)).cast("double")).alias("mined"))
    feats = (address_features(tx).join(mined, "address", "left")
             .withColumn("mined", F.coalesce("mined", F.lit(0.0))))
    feats = cut_lineage(feats)
    cols = FEATURES + ["mined"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)])
    model = pipeline.fit(feats)
    return model.transform(feats).select("address", F.col("cluster").cast("int").alias("cluster"),
                                         *cols)


def scam_address_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scam_address_classifier(read_transactions(spark, tables_dir),
                                   read_scam_reports(spark, tables_dir))


def address_behaviour_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_behaviour_clusters(read_transactions(spark, tables_dir),
                                      read_blocks(spark, tables_dir))
