"""The sixteen core analyses on the hand-built micro ledger."""

from decimal import Decimal

import pytest

from ledgerlens.plans import blocks, gas, rankings
from tests import ledger

BIG = Decimal("20000000000000000001")


@pytest.fixture(scope="module")
def t(spark):
    return {"tx": ledger.transactions(spark), "contracts": ledger.contracts(spark),
            "blocks": ledger.blocks(spark), "scams": ledger.scams(spark)}


def as_set(df):
    return {tuple(r) for r in df.collect()}


def as_list(df):
    return [tuple(r) for r in df.collect()]


def test_post_fork_top_recipients_keeps_empty_and_null_keys(t):
    assert as_list(rankings.post_fork_top_recipients(t["tx"])) == [
        ("0xe", BIG), ("", Decimal(80)), ("0xd", Decimal(60)), ("0xa", Decimal(18)),
        (None, Decimal(5))]
    assert as_list(rankings.pre_fork_top_recipients(t["tx"])) == [
        ("0xc", Decimal(40)), ("0xa", Decimal(30)), ("0xb", Decimal(0))]


def test_top_contracts_each_once_and_listings_repeat(t):
    assert as_list(rankings.top_contracts_by_value(t["tx"], t["contracts"])) == [
        ("0xe", BIG), ("0xa", Decimal(48))]
    assert as_list(rankings.top_contract_listings_by_value(t["tx"], t["contracts"])) == [
        ("0xe", BIG), ("0xa", Decimal(48)), ("0xa", Decimal(48)), ("0xb", Decimal(0))]


def test_top_miners_ties_by_key(t):
    assert as_list(rankings.top_miners_by_block_size(t["blocks"])) == [
        ("m1", Decimal(700)), ("m2", Decimal(700)), ("m4", Decimal(50))]


def test_monthly_avg_gas_price(t):
    assert as_set(gas.monthly_avg_gas_price(t["tx"])) == {
        ("09/2017", 3.0), ("10/2017", 10.0), ("01/2018", 40.0)}


def test_contract_block_means(t):
    assert as_set(blocks.contract_block_monthly_avg_difficulty(t["blocks"], t["contracts"])) == {
        ("09/2017", 100.0), ("10/2017", 350.0)}
    assert as_set(blocks.contract_block_monthly_avg_gas_used(t["blocks"], t["contracts"])) == {
        ("09/2017", 10.0), ("10/2017", 45.0)}


def test_duplicate_contracts_change_nothing(t, spark):
    doubled = t["contracts"].unionByName(t["contracts"])
    assert as_list(rankings.top_contracts_by_value(t["tx"], doubled)) == as_list(
        rankings.top_contracts_by_value(t["tx"], t["contracts"]))
    assert as_set(blocks.contract_block_monthly_avg_gas_used(t["blocks"], doubled)) == as_set(
        blocks.contract_block_monthly_avg_gas_used(t["blocks"], t["contracts"]))
