"""Learned views: the scam score separates reported addresses on held-out
candidates; clusters cover every address."""

import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import models
from ledgerlens.sources import read_blocks, read_scam_reports, read_transactions


def _auc(labels, scores):
    df = pd.DataFrame({"y": labels, "s": scores})
    df["r"] = df["s"].rank()
    pos, neg = (df.y == 1).sum(), (df.y == 0).sum()
    return (df.loc[df.y == 1, "r"].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_classifier_held_out_auc(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    out = models.scam_address_classifier(read_transactions(spark, tables),
                                         read_scam_reports(spark, tables)).toPandas()
    assert set(out.split) == {"train", "test"}
    assert out.score.between(0, 1).all()
    test = out[out.split == "test"]
    assert (test.label == 1).sum() >= 20 and (test.label == 0).sum() >= 20
    assert _auc(test.label, test.score) >= 0.8


def test_clusters(spark, small_dir):
    tx = read_transactions(spark, small_dir)
    out = models.address_behaviour_clusters(tx, read_blocks(spark, small_dir), k=4)
    rows = out.select("address", "cluster").collect()
    assert len(rows) == len({r.address for r in rows})
    assert {r.cluster for r in rows} <= set(range(4))


def test_features_are_finite_for_negative_amounts(spark):
    # Made-up rows with negative and invalid amounts.
    rows = [(f"t{i}", 1, f"0xs{i % 3}", "0xr", v, 21000, 5, 1500000000 + i, None)
            for i, v in enumerate(["-5000000000000000000000", "-1", "abc", "7", None])]
    tx = spark.createDataFrame(rows, "tx_hash string, block_number long, from_address string, "
                               "to_address string, value string, gas long, gas_price long, "
                               "block_ts long, ingest_ts timestamp")
    feats = models.address_features(tx).select(*models.FEATURES).collect()
    assert feats and all(v is not None and math.isfinite(v) for r in feats for v in r)


def _payments(spark):
    return spark.range(5000).selectExpr("cast(id % 70 as string) as from_address", "cast(id as string) as to_address",
                                        "'1' as value", "id as block_ts", "id as gas_price")


def test_tasks_hold_the_sketches_of_few_addresses(spark, monkeypatch):
    monkeypatch.setattr(models, "PAIRS_PER_TASK", 200)
    plan = models.address_features(_payments(spark))._jdf.queryExecution().executedPlan().toString()
    for side in ("from_address", "to_address"):
        assert re.search(rf"Exchange hashpartitioning\({side}#\d+, 25\), REPARTITION_BY_NUM", plan)
    # No sketch is sent on: both steps of the sums run where the pairs of an address lie.
    assert len(re.findall("Exchange hashpartitioning", plan)) <= 4


def test_classifier_features_count_all_rows(spark):
    found = {r.address: r for r in models.address_features(_payments(spark)).collect()}
    assert len(found) == 5000 and found["4999"].rows_in == 1 and found["4999"].sender_ratio == 1.0
    assert round(math.expm1(found["0"].out_n)) == 72


def test_sketches_are_held_one_at_a_time(spark):
    plan = models.address_features(_payments(spark))._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert steps and all("SortAggregate" in line for line in steps)


def test_addresses_with_many_pairs_have_the_same_features(spark, monkeypatch):
    # Half of the rows come from one sender, and some from none.
    rows = _payments(spark).withColumn("from_address", F.expr(
        "case when cast(to_address as int) % 2 = 0 then 'large' when cast(to_address as int) % 9 > 0 then from_address end"))
    found = lambda: sorted((tuple(r) for r in models.address_features(rows).collect()), key=str)
    whole = found()
    monkeypatch.setattr(models, "PAIRS_PER_TASK", 200)
    parted = found()
    assert [r[0] for r in parted] == [r[0] for r in whole]
    for a, b in zip(parted, whole):
        assert a[1:] == pytest.approx(b[1:])
