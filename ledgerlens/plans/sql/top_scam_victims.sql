-- The 100 senders paying the most to reported addresses.
WITH t AS (
  SELECT from_address, to_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx)
SELECT from_address AS address, sum(amount) AS total_value, count(*) AS payments,
       count(DISTINCT to_address) AS scams
FROM t
WHERE amount > 0 AND to_address IN (SELECT address FROM scam_reports)
GROUP BY from_address
ORDER BY total_value DESC, address ASC
LIMIT 100
