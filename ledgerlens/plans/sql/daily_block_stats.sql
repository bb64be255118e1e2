-- Per UTC day over one row per height: blocks, miners, exact means, transactions.
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY block_number
                        ORDER BY block_ts DESC, gas_used DESC NULLS LAST, block_hash DESC) AS rn
                 FROM ledger_blocks) WHERE rn = 1)
SELECT DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER) AS day,
       count(*) AS blocks, count(DISTINCT miner) AS miners,
       CAST(sum(CAST(difficulty AS DECIMAL(38,0))) AS DOUBLE) / nullif(count(difficulty), 0) AS avg_difficulty,
       CAST(sum(CAST(gas_used AS DECIMAL(38,0))) AS DOUBLE) / nullif(count(gas_used), 0) AS avg_gas_used,
       CAST(sum(tx_count) AS BIGINT) AS tx_count
FROM b WHERE block_ts BETWEEN -62135596800 AND 253402300799
GROUP BY 1
