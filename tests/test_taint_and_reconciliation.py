"""Tainted money against a plain ledger, and exports compared with loaded rows."""

import re

import pytest
from ledgerlens.plans import taint
from ledgerlens.plans.reconciliation import export_reconciliation
from ledgerlens.sources import read_scam_reports, read_table
from ledgerlens.sources.tables import BLOCKS, CONTRACTS, EXPORT_LINES, FLOWS, SCAM_REPORTS, TRANSACTIONS


def plain_ledger(flows, reported):
    """Transfer after transfer: address -> (received, tainted)."""
    balance, tainted, result = {}, {}, {}
    for row in sorted({r.transfer_id: r for r in flows}.values(), key=lambda r: r.transfer_id):
        if not re.fullmatch(r" *[+-]?[0-9]+ *", row.value or "") or int(row.value) <= 0 or not row.to_address:
            continue
        a, b, amount = row.from_address, row.to_address, int(row.value)
        had, bad = balance.get(a, 0), tainted.get(a, 0.0)
        share = min(had, amount) / had if had else 0
        balance[a], tainted[a] = max(had - amount, 0), bad * (max(had - amount, 0) / had) if had else 0.0
        passed = float(amount) if a in reported else bad * share
        balance[b], tainted[b] = balance.get(b, 0) + amount, tainted.get(b, 0.0) + passed
        got = result.get(b, (0, 0.0))
        result[b] = got[0] + amount, got[1] + passed
    return {k: v for k, v in result.items() if v[1] > 0 and k not in reported}


def check(flows, scams):
    expected = plain_ledger(flows.collect(), {r.address for r in scams.collect()})
    rows = taint.tainted_funds(flows, scams).collect()
    assert len(rows) == len(expected)
    assert {r.address: (int(r.received), r.tainted) for r in rows} == {
        k: (n, pytest.approx(t, rel=1e-9)) for k, (n, t) in expected.items()}
    assert all(r.tainted_share == pytest.approx(r.tainted / int(r.received)) for r in rows)
    return rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_taint_equals_a_plain_ledger(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert check(read_table(spark, tables, "ledger_flows"), read_scam_reports(spark, tables))


def made_up(spark, rows, reported=("bad",)):
    flows = spark.createDataFrame([(i, a, b, v, 0) for i, a, b, v in rows], FLOWS)
    return flows, spark.createDataFrame([(i, a, "x", "y", None, None, None) for i, a in enumerate(reported)], SCAM_REPORTS)


def test_taint_of_odd_transfers(spark):
    rows = [(1, "bad", "a", "60"), (2, "x", "a", "40"), (3, "a", "a", "50"), (4, "a", "b", " 150 "), (4, "a", "b", " 150 "),
            (5, "a", "late", "10"), (6, "b", "bad", "75"), (7, "b", "c", "75"), (8, "b", "d", "1"), (9, "c", None, "5"),
            (10, "c", "", "5"), (11, "c", "e", "-5"), (12, "c", "e", "1.5"), (13, "bad", "bad", "9")]
    got = {r.address: (int(r.received), r.tainted) for r in check(*made_up(spark, rows))}
    assert got == {"a": (150, pytest.approx(90)), "b": (150, pytest.approx(60)), "c": (75, pytest.approx(30))}
    assert taint.tainted_funds(*made_up(spark, [])).collect() == []


def test_taint_of_a_busy_address_that_spans_ranges(spark, monkeypatch):
    # Each send leaves a tenth, so 300 of them would leave the range of doubles without steps.
    monkeypatch.setattr(taint, "RANGE_ROWS", 50)
    rows = [(0, "shop", "hub", "100")]
    for i in range(1, 600, 2):
        rows += [(i, "bad" if i % 3 else "shop", "hub", "900"), (i + 1, "hub", f"p{i % 7}", "900")]
    check(*made_up(spark, rows))


def test_each_line_matches_one_row(spark, tmp_path):
    # Made-up exports: a repeated line, a header, a short line, a field with a comma in the table.
    line = "5,a,,1,2,3,4"
    text = [("transactions/x.csv", line), ("transactions/x.csv", line + "\r"), ("transactions/x.csv", "6,a,b,1,2,3,"),
            ("transactions/x.csv", "block_number,b,c,d,e,f,g"), ("transactions/x.csv", "7,short"),
            ("contracts/x.csv", "c,True,False,5,9"), ("blocks/x.csv", "5,h,m,1,2,3,4,5,6"), ("scams/x.csv", "1,2,3,4")]
    lines = spark.createDataFrame([(i, f, i, t) for i, (f, t) in enumerate(text)], EXPORT_LINES)
    tables = {
        "transactions": spark.createDataFrame([("h", 5, "a", None, "1", 2, 3, 4, None), ("i", 6, "a", "b", "1", 2, 3, None, None),
                                               ("j", 6, "a,b", "b", "1", 2, 3, None, None), ("k", 8, "a", "b", "1", 2, 3, 4, None)],
                                              TRANSACTIONS),
        "contracts": spark.createDataFrame([("c", True, False, "5", 9)], CONTRACTS),
        "blocks": spark.createDataFrame([(5, "h", "m", 1, 2, 3, 4, 5, 7)], BLOCKS)}
    got = export_reconciliation(lines, tables, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [
        ("blocks", "5", 1, 1, 1, 1), ("contracts", "5", 1, 1, 0, 0), ("transactions", "5", 2, 1, 1, 0),
        ("transactions", "6", 1, 2, 0, 1)]
    assert spark.read.parquet(f"{tmp_path}/unmatched").where("block_number = '8'").count() == 1
