-- One alert per hash whose first delivery pays a labelled scam address.
WITH labels AS (
  SELECT address, arg_max_null(category, report_id) AS category FROM scam_reports GROUP BY address),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_hash ORDER BY ingest_ts, from_address NULLS FIRST,
                 to_address NULLS FIRST, value NULLS FIRST, block_ts NULLS FIRST) AS rn
                     FROM ledger_tx) WHERE rn = 1),
t AS (SELECT *, CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
                     THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
      FROM f)
SELECT t.tx_hash, t.from_address, t.to_address, labels.category, t.amount, t.block_ts, t.ingest_ts
FROM t JOIN labels ON t.to_address = labels.address
WHERE labels.category IS NOT NULL AND t.amount > 0
