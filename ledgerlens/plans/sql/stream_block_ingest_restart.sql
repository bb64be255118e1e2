-- One row per block hash with the number of distinct hashes at its height.
WITH b AS (SELECT DISTINCT ON (block_hash) block_hash, block_number, miner, gas_used, block_ts
           FROM ledger_blocks)
SELECT block_hash, block_number, miner, gas_used, block_ts,
       count(*) OVER (PARTITION BY block_number) AS versions
FROM b
