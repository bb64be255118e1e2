-- Per reported address: latest label and its positive payments.
WITH labels AS (
  SELECT address, arg_max_null(category, report_id) AS category FROM scam_reports GROUP BY address),
t AS (
  SELECT from_address, to_address, block_ts,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx),
p AS (
  SELECT to_address AS address, count(*) AS payments, sum(amount) AS total_value,
         count(DISTINCT from_address) AS payers, min(block_ts) AS first_ts, max(block_ts) AS last_ts
  FROM t WHERE amount > 0 GROUP BY to_address)
SELECT l.address, l.category, coalesce(p.payments, 0) AS payments,
       coalesce(p.total_value, CAST(0 AS DECIMAL(38,0))) AS total_value,
       coalesce(p.payers, 0) AS payers, p.first_ts, p.last_ts
FROM labels l LEFT JOIN p ON l.address = p.address
