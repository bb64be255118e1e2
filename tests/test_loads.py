"""Loads: restartable batches, idempotent reruns, text sinks and the
one-shot run of the core analyses."""

import os
import time

from ledgerlens.plans import loads
from ledgerlens.plans.loads import ANALYSES
from ledgerlens.sources import read_contracts, read_transactions


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_contracts_upsert_merges_new_files(spark, odd_dir, tmp_path):
    contracts, export = read_contracts(spark, odd_dir), str(tmp_path / "export")
    contracts.where("address < '0x8'").coalesce(1).write.parquet(f"{export}/day=1")
    loads.contracts_upsert(spark.read.parquet(export).drop("day"), str(tmp_path / "dim"))
    contracts.where("not address < '0x8'").repartition(6).write.parquet(f"{export}/day=2")
    grown = loads.contracts_upsert(spark.read.parquet(export).drop("day"), str(tmp_path / "dim"))
    assert _rows(grown) == _rows(contracts.where("address is not null").dropDuplicates(["address"]))


def test_contracts_upsert_restart(spark, odd_dir, tmp_path):
    contracts = read_contracts(spark, odd_dir)
    one = loads.contracts_upsert(contracts, str(tmp_path / "one"))
    target = str(tmp_path / "two")
    loads.contracts_upsert(contracts, target, stop_after=1)
    two = loads.contracts_upsert(contracts, target)
    expected = contracts.dropDuplicates(["address"])
    assert _rows(one) == _rows(two) == _rows(expected)


def test_contracts_upsert_null_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "export")
    spark.createDataFrame(
        [("0xa", True, False, "7", 100), ("0xb", False, False, None, None),
         ("0xa", None, True, None, None), ("0xb", False, False, "9", 200)],
        "address string, is_erc20 boolean, is_erc721 boolean, block_number string, block_ts long",
    ).coalesce(1).write.parquet(path)
    out = loads.contracts_upsert(spark.read.parquet(path), str(tmp_path / "dim"), batches=4)
    assert _rows(out) == [("0xa", True, True, "7", 100), ("0xb", False, False, "9", 200)]


def test_partition_by_month_rerun_replaces(spark, small_dir, tmp_path):
    tx = read_transactions(spark, small_dir)
    path = str(tmp_path / "by_month")
    first = _rows(loads.partition_transactions_by_month(tx, path))
    second = _rows(loads.partition_transactions_by_month(tx, path))
    assert first == second
    assert sum(r[1] for r in second) == tx.count()


def test_ranked_contract_report(spark, small_dir, tmp_path):
    tx, contracts = read_transactions(spark, small_dir), read_contracts(spark, small_dir)
    path = str(tmp_path / "ranked")
    report = loads.write_ranked_contract_report(tx, contracts, path)
    written = [r.value for r in spark.read.text(path).collect()]
    assert written == [r.line for r in report.orderBy("rank").collect()]
    assert [r.rank for r in report.orderBy("rank").collect()] == list(range(1, len(written) + 1))


def test_contracts_upsert_follows_file_order(spark, tmp_path):
    schema = ("address string, is_erc20 boolean, is_erc721 boolean, block_number string, "
              "block_ts long")
    export = tmp_path / "export"
    # Made-up export in three files; later files update earlier rows.
    batches = [
        [("0xa", False, False, "7", 100), ("0xb", False, False, None, None)],
        [("0xb", True, None, "9", None), ("0xc", False, False, "3", 50)],
        [("0xa", None, True, None, 101), ("0xc", None, None, None, None)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(export / f"part{i}"))
    files = sorted(str(p) for p in export.rglob("*.parquet"))
    contracts = spark.read.schema(schema).parquet(*files)
    for n in (1, 2, 3, 6):
        out = loads.contracts_upsert(contracts, str(tmp_path / f"dim{n}"), batches=n)
        assert _rows(out) == [("0xa", False, True, "7", 101), ("0xb", True, False, "9", None),
                              ("0xc", False, False, "3", 50)]


def test_run_all_fails_when_an_analysis_fails(spark, small_dir, tmp_path, monkeypatch):
    import pytest

    def broken(_tables):
        raise RuntimeError("analysis failed")

    monkeypatch.setitem(loads.ANALYSES, "broken", broken)
    with pytest.raises(RuntimeError, match="analysis failed"):
        loads.run_all_analyses(spark, small_dir, str(tmp_path / "out"))


def test_incremental_load_of_an_empty_table(spark, odd_dir, tmp_path):
    tx = read_transactions(spark, odd_dir)
    empty = loads.incremental_transaction_load(tx.limit(0), str(tmp_path / "t"))
    assert empty.columns == loads.TX_COLUMNS and empty.count() == 0
