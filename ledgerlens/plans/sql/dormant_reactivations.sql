-- Per UTC month: sends after more than 365 days of silence from the same sender.
WITH t AS (
  SELECT from_address AS address, block_ts,
         block_ts - lag(block_ts) OVER (PARTITION BY from_address ORDER BY block_ts) AS gap
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799)
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS reactivations, count(DISTINCT address) AS addresses
FROM t WHERE gap > 365 * 86400
GROUP BY 1
