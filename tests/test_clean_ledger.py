"""Repaired times, month-end balances and rolling activity on small ledgers with worked answers."""

import datetime as dt

import pytest

from ledgerlens.plans.balances import monthly_richest_addresses
from ledgerlens.plans.recent_activity import DailyActivity, rolling_30day_active_addresses
from ledgerlens.plans.repair import write_repaired_transactions
from ledgerlens.sources import read_transactions
from ledgerlens.sources.tables import BLOCKS, TRANSACTIONS
from tests.compare import duck

# All rows are made up for the tests.
NOON = dt.datetime(2019, 1, 1, 12)
JAN, MAR, DEC = 1484000000, 1489000000, 1513000000


def tx(spark, *rows):
    """Rows (hash, from, to, value, block_ts, block_number, minute of delivery)."""
    return spark.createDataFrame(
        [(h, block, a, b, value, 1, 1, ts, NOON + dt.timedelta(minutes=minute)) for h, a, b, value, ts, block, minute in rows],
        TRANSACTIONS)


def test_times_are_repaired_in_order(spark, tmp_path):
    rows = tx(spark, ("given", "a", "b", "1", JAN, 1, 0), ("given", "a", "b", "2", MAR, 1, 5),
              ("millis", "a", "b", " +7 ", JAN * 1000 + 999, 1, 0), ("block", "a", None, "1.5", None, 2, 0),
              ("far", "a", "b", "1", 9, 2, 0), ("none", "a", "b", "1", 1600000001, 3, 0), ("gone", "a", "b", "1", None, 9, 0))
    # The later row of height 2 counts; that of height 3 has no usable time.
    blocks = spark.createDataFrame([(2, "x", "m", 1, 1, 1, 1, JAN, 1), (2, "y", "m", 1, 1, 1, 1, MAR, 1),
                                    (3, "z", "m", 1, 1, 1, 1, 5, 1)], BLOCKS)
    got = write_repaired_transactions(rows.repartition(3), blocks, str(tmp_path))
    assert {r.tx_hash: (r.amount, r.block_ts, r.time_source) for r in got.collect()} == {
        "given": (1, JAN, "given"), "millis": (7, JAN, "milliseconds"), "block": (None, MAR, "block"),
        "far": (1, MAR, "block"), "none": (1, None, "none"), "gone": (1, None, "none")}
    table = lambda timed: spark.read.parquet(f"{tmp_path}/transactions/timed={timed}")
    assert {r.tx_hash for r in table("false").collect()} == {"none", "gone"}
    assert {r.month for r in table("true").where("tx_hash != 'given'").select("month").collect()} == {"2017-01", "2017-03"}


def test_balances_last_until_the_next_transfer(spark):
    rows = tx(spark, ("1", "x", "a", "50", JAN, 1, 0), ("2", "x", "b", "50", JAN, 1, 0), ("3", "a", "c", "20", MAR, 1, 0),
              ("4", "b", "", "50", DEC, 1, 0), ("5", "b", "c", "oops", DEC, 1, 0))
    got = [tuple(r) for r in monthly_richest_addresses(rows, 2).orderBy("month", "rank").collect()]
    assert got == [("01/2017", 1, "a", 50), ("01/2017", 2, "b", 50), ("03/2017", 1, "b", 50), ("03/2017", 2, "a", 30),
                   ("12/2017", 1, "a", 30), ("12/2017", 2, "c", 20)]


EXACT = """
WITH roles AS (
  SELECT CAST(make_timestamp(block_ts * 1000000) AS DATE) AS day, unnest([from_address, nullif(to_address, '')]) AS address
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799)
SELECT days.day, count(DISTINCT address) FROM (SELECT DISTINCT day FROM roles) days
JOIN roles ON roles.day BETWEEN days.day - 29 AND days.day GROUP BY days.day
"""


def near(got, tables):
    exact = dict(duck(tables, EXACT)[1])
    got = {r.day: r.active_30d for r in got.collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[day] - n) <= max(1, 0.02 * n) for day, n in exact.items())


def test_rolling_activity_is_within_two_percent(spark, small_dir, tmp_path):
    near(rolling_30day_active_addresses(read_transactions(spark, small_dir), str(tmp_path)), small_dir)


def test_rolling_activity_grows_by_deliveries_and_late_rows(spark, odd_dir, tmp_path):
    rows, kept = read_transactions(spark, odd_dir), DailyActivity(spark, str(tmp_path))
    kept.refresh(rows.where("year(ingest_ts) < 2018 and block_number % 2 = 0"))
    kept.add(rows.where("block_number % 2 = 1"))
    kept.add(rows.where("block_number % 2 = 0"))
    near(kept.active(), odd_dir)


def test_a_refresh_reads_new_deliveries_only(spark, tmp_path):
    first = tx(spark, ("1", "a", "b", "1", JAN, 1, 0), ("2", "a", "c", "1", JAN, 1, 9))
    assert rolling_30day_active_addresses(first, str(tmp_path)).first().active_30d == 3
    later = tx(spark, ("0", "old", "older", "1", JAN, 1, 5), ("3", "d", None, "1", JAN, 1, 10))
    assert rolling_30day_active_addresses(later, str(tmp_path)).first().active_30d == 4


@pytest.mark.parametrize("build", [lambda t, f: monthly_richest_addresses(t), rolling_30day_active_addresses])
def test_empty_ledger(spark, tmp_path, build):
    assert build(spark.createDataFrame([], TRANSACTIONS), str(tmp_path)).collect() == []
