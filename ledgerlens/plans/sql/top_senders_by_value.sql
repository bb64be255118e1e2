-- Ten senders with the largest exact totals of valid amounts.
WITH t AS (
  SELECT from_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx)
SELECT from_address AS address, sum(amount) AS total_value, count(*) AS tx_count
FROM t WHERE amount IS NOT NULL GROUP BY from_address
ORDER BY total_value DESC, address ASC
LIMIT 10
