-- Monthly positive payments to labelled scam addresses per latest category.
WITH labels AS (
  SELECT address, arg_max_null(category, report_id) AS category FROM scam_reports GROUP BY address),
t AS (
  SELECT block_ts, from_address, to_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799)
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
       category, count(*) AS tx_count, sum(amount) AS total_value,
       count(DISTINCT from_address) AS victims
FROM t JOIN labels ON t.to_address = labels.address
WHERE amount > 0 AND category IS NOT NULL
GROUP BY 1, 2
