-- Per address: first and last block time and rows as sender and recipient.
WITH roles AS (
  SELECT from_address AS address, block_ts, 1 AS s, 0 AS r FROM ledger_tx
  UNION ALL
  SELECT to_address, block_ts, 0, 1 FROM ledger_tx WHERE to_address IS NOT NULL AND to_address <> '')
SELECT address, min(block_ts) AS first_ts, max(block_ts) AS last_ts,
       CAST(sum(s) AS BIGINT) AS sent, CAST(sum(r) AS BIGINT) AS received
FROM roles GROUP BY address
