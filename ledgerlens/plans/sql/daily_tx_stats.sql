-- Per UTC day: rows, distinct senders and recipients, exact total, mean gas price.
WITH t AS (
  SELECT DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER) AS day,
         from_address, to_address, gas_price,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx
  WHERE block_ts BETWEEN -62135596800 AND 253402300799)
SELECT day, count(*) AS tx_count,
       count(DISTINCT from_address) AS senders,
       count(DISTINCT to_address) AS recipients,
       coalesce(sum(amount), CAST(0 AS DECIMAL(38,0))) AS total_value,
       CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / nullif(count(gas_price), 0) AS avg_gas_price
FROM t GROUP BY day
