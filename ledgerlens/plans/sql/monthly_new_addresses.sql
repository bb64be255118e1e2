-- Addresses first seen in each UTC month, with the running total.
WITH t AS (
  SELECT from_address, to_address, block_ts FROM ledger_tx
  WHERE block_ts BETWEEN -62135596800 AND 253402300799),
roles AS (
  SELECT from_address AS address, block_ts FROM t
  UNION ALL
  SELECT to_address, block_ts FROM t WHERE to_address IS NOT NULL AND to_address <> ''),
firsts AS (SELECT address, min(block_ts) AS ts FROM roles GROUP BY address),
g AS (SELECT date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS m,
             count(*) AS new_addresses FROM firsts GROUP BY 1)
SELECT strftime(m, '%m/%Y') AS month, new_addresses,
       CAST(sum(new_addresses) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS cumulative
FROM g
