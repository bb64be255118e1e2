"""Jobs that keep a store, a stream or outputs in a folder the caller names."""

import datetime as dt
import os

import pytest

from ledgerlens.plans import loads, store
from ledgerlens.sources.tables import RECEIPTS, TRANSACTIONS
from ledgerlens.streaming.settlement import stream_transaction_settlement


def tx(spark, *rows):
    """Rows (hash, day of 2018 or later that delivered it, block_ts)."""
    start = dt.datetime(2018, 1, 1)
    return spark.createDataFrame([(h, 1, "a", "b", "1", 1, 3, ts, start + dt.timedelta(days=day)) for h, day, ts in rows],
                                 TRANSACTIONS)


JUNE, JULY = 1528000000, 1531000000


def test_store_resumes_and_adds_late_rows(spark, tmp_path):
    folder = str(tmp_path / "store")
    first = tx(spark, ("h1", 1, JUNE), ("h1", 2, JUNE), ("h2", 3, JULY), ("h3", 400, JULY))
    runs = [tuple(r) for r in store.ledger_store_refresh(first, folder).collect()]
    assert runs == [(2018, 3, 2, 1, 2, 2), (2019, 1, 1, 0, 3, 1)]
    again = [tuple(r) for r in store.ledger_store_refresh(first, folder).collect()]
    assert again == [(2018, 3, 0, 3, 3, 0), (2019, 1, 0, 1, 3, 0)]
    late = first.union(tx(spark, ("h4", 5, None), ("h3", 6, JUNE)))
    assert tuple(store.ledger_store_refresh(late, folder).first()) == (2018, 5, 1, 4, 4, 0)
    kept = store.TransactionStore(spark, folder)
    # The earlier delivery of h3 replaced the one that was known, and moved it to another month.
    assert sorted((r.tx_hash, r.block_ts) for r in kept.transactions().collect()) == [
        ("h1", JUNE), ("h2", JULY), ("h3", JUNE), ("h4", None)]
    assert sorted(r.tx_count for r in kept.months().collect()) == [1, 2]


def test_store_recovers_from_a_run_that_stopped_halfway(spark, tmp_path, monkeypatch):
    folder, rows = str(tmp_path / "store"), tx(spark, ("h1", 1, JUNE), ("h2", 400, JULY))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(store, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            store.ledger_store_refresh(rows, folder)
    assert store.TransactionStore(spark, folder).transactions().count() == 0
    assert [r.stored for r in store.ledger_store_refresh(rows, folder).collect()] == [1, 2]


def test_settlement_in_any_order_with_restarts(spark, tmp_path):
    """Receipts before and after their transactions, a later copy, and one hash on each side alone."""
    left, right, work = (str(tmp_path / name) for name in ("tx", "receipts", "work"))
    receipt = lambda *rows: spark.createDataFrame(rows, RECEIPTS)
    receipt(("h1", 1, 10), ("h9", 1, 1)).write.parquet(f"{right}/a")
    tx(spark, ("h2", 9, 5)).write.parquet(f"{left}/a")
    run = lambda: sorted(map(tuple, stream_transaction_settlement(spark, f"{left}/*", f"{right}/*", work, 1).collect()))
    assert run() == []
    tx(spark, ("h1", 3, 7), ("h3", 3, None), ("h4", 3, 4)).write.parquet(f"{left}/b")
    assert run() == [("h1", 7, "ok", 30)]
    receipt(("h2", 0, 20), ("h3", None, 2), ("h1", 1, 10)).write.parquet(f"{right}/b")
    tx(spark, ("h2", 2, 6), ("h1", 5, 8)).write.parquet(f"{left}/c")
    expected = [("h1", 7, "ok", 30), ("h2", 6, "failed", 60), ("h3", None, "unknown", 6)]
    assert run() == expected
    assert run() == expected
