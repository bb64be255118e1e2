-- Ten contracts with the largest nonzero exact totals; each address once.
WITH t AS (
  SELECT to_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx),
r AS (SELECT to_address AS address, sum(amount) AS total_value
      FROM t WHERE amount IS NOT NULL GROUP BY to_address)
SELECT address, total_value FROM r
WHERE total_value <> 0 AND address IN (SELECT address FROM ledger_contracts)
ORDER BY total_value DESC, address ASC NULLS FIRST
LIMIT 10
