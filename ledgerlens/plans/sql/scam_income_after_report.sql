-- Income of scams before and after their first report, per latest category and status.
WITH paid AS (
  SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount FROM ledger_tx)
  WHERE amount > 0),
s AS (
  SELECT address, arg_max({'c': category, 's': status}, report_id) AS label, min(reported_at) AS first
  FROM scam_reports GROUP BY address HAVING min(reported_at) IS NOT NULL),
i AS (
  SELECT s.address, any_value(label) AS label,
         sum(amount) FILTER (make_timestamp(block_ts * 1000000) < first::TIMESTAMP) AS before,
         sum(amount) FILTER (make_timestamp(block_ts * 1000000) >= first::TIMESTAMP) AS after
  FROM s LEFT JOIN (FROM paid WHERE block_ts BETWEEN -62135596800 AND 253402300799) p ON p.to_address = s.address GROUP BY s.address)
SELECT label.c AS category, label.s AS status, count(*) AS addresses, count(after) AS paid_after,
       coalesce(sum(before), 0)::DECIMAL(38,0) AS value_before, coalesce(sum(after), 0)::DECIMAL(38,0) AS value_after
FROM i GROUP BY ALL
