-- Lower median gas price per UTC month (value at position ceil(n/2)).
WITH t AS (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         gas_price
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799 AND gas_price IS NOT NULL),
r AS (SELECT month, gas_price, row_number() OVER (PARTITION BY month ORDER BY gas_price) AS pos,
             count(*) OVER (PARTITION BY month) AS n FROM t)
SELECT month, n, gas_price AS median_price FROM r WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)
