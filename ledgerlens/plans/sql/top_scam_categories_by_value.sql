-- Ten latest-label categories by exact positive amounts received.
WITH labels AS (
  SELECT address, arg_max_null(category, report_id) AS category FROM scam_reports GROUP BY address),
t AS (
  SELECT to_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx)
SELECT category, sum(amount) AS total_value
FROM t JOIN labels ON t.to_address = labels.address
WHERE amount > 0 AND category IS NOT NULL
GROUP BY category
ORDER BY total_value DESC, category ASC NULLS FIRST
LIMIT 10
