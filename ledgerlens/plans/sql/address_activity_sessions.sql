-- Per sending address: rows, sessions split by more than an hour of silence,
-- mean rows per session, longest gap, first and last send.
WITH t AS (
  SELECT from_address AS address, block_ts,
         block_ts - lag(block_ts) OVER (PARTITION BY from_address ORDER BY block_ts) AS gap
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799)
SELECT address, count(*) AS tx_count,
       count(*) FILTER (WHERE gap IS NULL OR gap > 3600) AS sessions,
       CAST(count(*) AS DOUBLE) / count(*) FILTER (WHERE gap IS NULL OR gap > 3600) AS avg_session_rows,
       max(gap) AS max_gap_seconds, min(block_ts) AS first_ts, max(block_ts) AS last_ts
FROM t GROUP BY address
