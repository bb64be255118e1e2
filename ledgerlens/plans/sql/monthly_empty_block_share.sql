-- Monthly share of collapsed heights that carried no transactions.
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY block_number
                        ORDER BY block_ts DESC, gas_used DESC NULLS LAST, block_hash DESC) AS rn
                 FROM ledger_blocks) WHERE rn = 1),
bm AS (SELECT *, strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month
       FROM b WHERE block_ts BETWEEN -62135596800 AND 253402300799)
SELECT month, count(*) AS blocks, count(*) FILTER (WHERE tx_count = 0) AS empty_blocks,
       CAST(count(*) FILTER (WHERE tx_count = 0) AS DOUBLE) / count(*) AS empty_share
FROM bm GROUP BY month
