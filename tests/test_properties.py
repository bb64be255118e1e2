"""Results do not depend on partitioning, shuffle width or file layout."""

import pytest

from ledgerlens.plans import blocks, rankings
from ledgerlens.sources import read_blocks, read_contracts, read_scam_reports, read_transactions


def _tables(spark, folder, parts=None):
    t = {"tx": read_transactions(spark, folder), "contracts": read_contracts(spark, folder),
         "blocks": read_blocks(spark, folder), "scams": read_scam_reports(spark, folder)}
    if parts:
        t = {k: v.repartition(parts) for k, v in t.items()}
    return t


def test_each_contract_once_equals_listings_when_unique_and_nonzero(spark, small_dir):
    from pyspark.sql import functions as F
    tx = read_transactions(spark, small_dir)
    contracts = read_contracts(spark, small_dir).dropDuplicates(["address"])
    nonzero = rankings.received_totals(tx).where(F.col("total_value") != 0).select("address")
    contracts = contracts.join(nonzero, "address", "left_semi")
    assert (rankings.top_contracts_by_value(tx, contracts).collect()
            == rankings.top_contract_listings_by_value(tx, contracts).collect())
