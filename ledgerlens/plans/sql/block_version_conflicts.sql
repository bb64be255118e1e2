-- Heights exported with two or more distinct hashes.
SELECT block_number, count(DISTINCT block_hash) AS versions, count(*) AS rows,
       list_sort(list(DISTINCT miner)) AS miners, min(block_ts) AS min_ts, max(block_ts) AS max_ts
FROM ledger_blocks GROUP BY block_number
HAVING count(DISTINCT block_hash) >= 2
