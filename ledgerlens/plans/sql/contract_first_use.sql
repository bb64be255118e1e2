-- Per contract address: creation time, first incoming row time, wait, rows received.
WITH c AS (SELECT address, min(block_ts) AS created_ts FROM ledger_contracts
           WHERE address IS NOT NULL GROUP BY address),
u AS (SELECT to_address AS address, min(block_ts) AS first_tx_ts, count(*) AS tx_rows
      FROM ledger_tx WHERE to_address IS NOT NULL GROUP BY to_address)
SELECT c.address, c.created_ts, u.first_tx_ts, u.first_tx_ts - c.created_ts AS wait_seconds,
       coalesce(u.tx_rows, 0) AS tx_rows
FROM c LEFT JOIN u ON c.address = u.address
