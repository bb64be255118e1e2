"""ledgerlens: Spark DataFrame analytics over blockchain ledger exports.

The package reads transaction, block, contract and scam-report exports
(typed Parquet tables or raw comma-separated export lines) and computes
activity series, rankings, fork comparisons, gas trends, scam flows, data
quality reports, graph measures and streaming loads.  Every analysis is a
lazy function from DataFrames to a DataFrame built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the scan and
plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"

FORK_CUTOFF = 1508131331
"""Epoch second of the protocol fork (2017-10-16 05:22:11 UTC)."""
