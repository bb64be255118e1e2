-- Per UTC month: rows, exact sum and mean of gas x gas_price.
WITH t AS (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         CAST(CAST(gas AS DECIMAL(38,0)) * CAST(gas_price AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS fee
  FROM ledger_tx
  WHERE block_ts BETWEEN -62135596800 AND 253402300799 AND gas_price IS NOT NULL AND gas IS NOT NULL)
SELECT month, count(*) AS tx_count, sum(fee) AS fee_ceiling,
       CAST(sum(fee) AS DOUBLE) / count(*) AS avg_fee_ceiling
FROM t GROUP BY month
