-- Per latest category: reported addresses with a first positive payment and a
-- report time, how many were paid before their first report, mean lag in days.
WITH r AS (
  SELECT address, arg_max_null(category, report_id) AS category, min(reported_at) AS first_report
  FROM scam_reports GROUP BY address),
t AS (
  SELECT to_address, block_ts,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799),
p AS (SELECT to_address AS address, min(block_ts) AS first_paid FROM t
      WHERE amount > 0 GROUP BY to_address)
SELECT category, count(*) AS addresses,
       count(*) FILTER (WHERE epoch_us(first_report) / 1e6 > first_paid) AS paid_before_report,
       avg((epoch_us(first_report) / 1e6 - first_paid) / 86400.0) AS avg_lag_days
FROM r JOIN p USING (address)
WHERE first_report IS NOT NULL
GROUP BY category
