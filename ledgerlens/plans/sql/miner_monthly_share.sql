-- Per month and miner: heights, share of the month, rank by heights.
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY block_number
                        ORDER BY block_ts DESC, gas_used DESC NULLS LAST, block_hash DESC) AS rn
                 FROM ledger_blocks) WHERE rn = 1),
bm AS (SELECT *, strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month
       FROM b WHERE block_ts BETWEEN -62135596800 AND 253402300799),
g AS (SELECT month, miner, count(*) AS blocks FROM bm GROUP BY month, miner)
SELECT month, miner, blocks,
       CAST(blocks AS DOUBLE) / sum(blocks) OVER (PARTITION BY month) AS share,
       CAST(row_number() OVER (PARTITION BY month ORDER BY blocks DESC, miner ASC NULLS FIRST)
            AS INTEGER) AS rank
FROM g
