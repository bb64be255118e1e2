-- Heights referenced by transactions but absent from the block export.
SELECT block_number, count(*) AS tx_rows FROM ledger_tx
WHERE block_number NOT IN (SELECT block_number FROM ledger_blocks WHERE block_number IS NOT NULL)
GROUP BY block_number
