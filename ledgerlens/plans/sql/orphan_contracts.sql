-- Contract (address, block text) pairs naming no exported block.
SELECT address, block_number, count(*) AS rows,
       CASE WHEN block_number IS NULL THEN 'null' ELSE 'no_block' END AS reason
FROM ledger_contracts
WHERE block_number IS NULL
   OR block_number NOT IN (SELECT CAST(block_number AS VARCHAR) FROM ledger_blocks)
GROUP BY address, block_number
