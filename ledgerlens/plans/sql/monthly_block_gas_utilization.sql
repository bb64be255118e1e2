-- Monthly count, mean and max of gas_used / gas_limit over collapsed heights.
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY block_number
                        ORDER BY block_ts DESC, gas_used DESC NULLS LAST, block_hash DESC) AS rn
                 FROM ledger_blocks) WHERE rn = 1),
bm AS (SELECT *, strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month
       FROM b WHERE block_ts BETWEEN -62135596800 AND 253402300799)
SELECT month, count(*) AS blocks,
       avg(CAST(gas_used AS DOUBLE) / CAST(gas_limit AS DOUBLE)) AS avg_utilization,
       max(CAST(gas_used AS DOUBLE) / CAST(gas_limit AS DOUBLE)) AS max_utilization
FROM bm WHERE gas_used IS NOT NULL AND gas_limit > 0
GROUP BY month
