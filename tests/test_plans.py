"""Physical plan shape: work stays in the JVM, filters reach the scan,
top-k is a bounded sort and projections prune columns."""

from ledgerlens.plans import rankings
from ledgerlens.sources import read_contracts, read_transactions


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, small_dir):
    plan = _plan(rankings.post_fork_top_recipients(read_transactions(spark, small_dir)))
    assert "TakeOrderedAndProject" in plan


def test_per_month_top_k_limits_before_shuffle(spark, small_dir):
    plan = _plan(rankings.monthly_top_recipients(read_transactions(spark, small_dir)))
    assert "WindowGroupLimit" in plan


def test_totals_aggregate_before_a_sort_merge_join(spark, small_dir):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        # As with a contract table too large to broadcast.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        df = rankings.top_contracts_by_value(read_transactions(spark, small_dir),
                                             read_contracts(spark, small_dir))
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", old_aqe)
    join_at = plan.index("SortMergeJoin")
    assert "LeftSemi" in plan[join_at:join_at + 80]
    # The final sum over recipients sits below the join, on the transaction side.
    assert "HashAggregate(keys=[to_address" in plan[join_at:]
