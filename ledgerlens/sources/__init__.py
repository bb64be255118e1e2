"""Readers for the ledger tables and raw export lines, and text sinks."""

from ledgerlens.sources.tables import (
    TABLES, read_table, read_transactions, read_blocks, read_contracts,
    read_scam_reports, read_export_lines, read_receipts,
)

__all__ = [
    
    
    "TABLES", "read_table", "read_transactions", "read_blocks",
    "read_contracts", "read_scam_reports", "read_export_lines", "read_receipts",
]
