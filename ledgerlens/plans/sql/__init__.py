"""DuckDB SQL (stating the expected result) for the analyses whose result
SQL can state exactly.  Each ``<analysis>.sql`` file reads the ledger tables as
views named ``ledger_tx``, ``ledger_blocks``, ``ledger_contracts``,
``scam_reports`` and ``export_lines``; the tests run it beside the Spark
plan and compare the results.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql() -> dict[str, str]:
    """Analysis name -> DuckDB SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
