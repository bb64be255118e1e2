-- Monthly gaps between consecutive collapsed heights (month of the later block).
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY block_number
                        ORDER BY block_ts DESC, gas_used DESC NULLS LAST, block_hash DESC) AS rn
                 FROM ledger_blocks) WHERE rn = 1),
i AS (SELECT block_ts, block_ts - lag(block_ts) OVER (ORDER BY block_number) AS gap,
             lag(block_number) OVER (ORDER BY block_number) AS prev FROM b)
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS intervals, CAST(sum(gap) AS DOUBLE) / count(*) AS avg_interval,
       min(gap) AS min_interval, max(gap) AS max_interval
FROM i WHERE prev IS NOT NULL AND block_ts BETWEEN -62135596800 AND 253402300799
GROUP BY 1
