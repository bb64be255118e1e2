-- Recipients of any kind with the largest exact totals on one side of the cutoff.
WITH t AS (
  SELECT to_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx WHERE block_ts >= 1508131331)
SELECT to_address AS address, sum(amount) AS total_value
FROM t WHERE amount IS NOT NULL
GROUP BY to_address
ORDER BY total_value DESC, address ASC NULLS FIRST
LIMIT 10
