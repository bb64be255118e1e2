-- Rows priced above ten times their month's lower median gas price.
WITH t AS (
  SELECT tx_hash, strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         gas_price
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799 AND gas_price IS NOT NULL),
r AS (SELECT month, gas_price, row_number() OVER (PARTITION BY month ORDER BY gas_price) AS pos,
             count(*) OVER (PARTITION BY month) AS n FROM t),
med AS (SELECT month, gas_price AS median_price FROM r WHERE pos = CAST(ceil(n / 2.0) AS BIGINT))
SELECT t.tx_hash, t.month, t.gas_price, med.median_price,
       CASE WHEN med.median_price <> 0
            THEN CAST(t.gas_price AS DOUBLE) / CAST(med.median_price AS DOUBLE) END AS ratio
FROM t JOIN med ON t.month = med.month
WHERE CAST(t.gas_price AS DECIMAL(38,0)) > CAST(med.median_price AS DECIMAL(38,0)) * 10
