-- Monthly exact totals of valid amounts and their running total in calendar order.
WITH t AS (
  SELECT date_trunc('month', DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER)) AS m,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799),
g AS (SELECT m, sum(amount) AS month_value FROM t WHERE amount IS NOT NULL GROUP BY m)
SELECT strftime(m, '%m/%Y') AS month, month_value,
       CAST(sum(month_value) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,0)) AS cumulative_value
FROM g
