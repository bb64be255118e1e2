-- Exact distinct active addresses per UTC month, overall and per role.
WITH t AS (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         from_address, to_address
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799),
roles AS (
  SELECT month, from_address AS address, 1 AS s, 0 AS r FROM t
  UNION ALL
  SELECT month, to_address, 0, 1 FROM t WHERE to_address IS NOT NULL AND to_address <> '')
SELECT month, count(DISTINCT address) AS active,
       count(DISTINCT address) FILTER (WHERE s = 1) AS senders,
       count(DISTINCT address) FILTER (WHERE r = 1) AS recipients
FROM roles GROUP BY month
