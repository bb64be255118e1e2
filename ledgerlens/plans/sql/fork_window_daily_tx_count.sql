-- Daily rows and mean valid amount for 30 days either side of the cutoff.
WITH t AS (
  SELECT block_ts,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx
  WHERE block_ts >= 1508131331 - 2592000 AND block_ts < 1508131331 + 2592000)
SELECT CAST(floor((block_ts - 1508131331) / 86400) AS INTEGER) AS day_offset,
       count(*) AS tx_count,
       CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_value
FROM t GROUP BY 1
