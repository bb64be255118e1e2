-- Final contract dimension: one row per address text (repeated rows are copies).
SELECT DISTINCT ON (address) address, is_erc20, is_erc721, block_number, block_ts
FROM ledger_contracts
