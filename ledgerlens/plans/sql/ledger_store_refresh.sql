-- One run per UTC year of delivery: what it delivered, added and left stored.
WITH f AS (
  SELECT * FROM ledger_tx
  QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY ingest_ts, block_ts DESC NULLS LAST) = 1),
d AS (SELECT year(ingest_ts AT TIME ZONE 'UTC') AS run, count(*) AS delivered FROM ledger_tx GROUP BY run),
a AS (
  SELECT year(ingest_ts AT TIME ZONE 'UTC') AS run, count(*) AS added,
         count(DISTINCT CASE WHEN block_ts BETWEEN -62135596800 AND 253402300799 THEN strftime(make_timestamp(block_ts * 1000000), '%m/%Y') END) AS months_changed
  FROM f GROUP BY run)
SELECT run::INT AS run, delivered, coalesce(added, 0) AS added, delivered - coalesce(added, 0) AS repeated,
       coalesce(sum(added) OVER (ORDER BY run), 0)::BIGINT AS stored, coalesce(months_changed, 0) AS months_changed
FROM d LEFT JOIN a USING (run)
