-- Ten miners by exact total size over blocks with positive size; copies count.
SELECT miner, sum(CAST(size AS DECIMAL(38,0))) AS total_size
FROM ledger_blocks WHERE size > 0
GROUP BY miner
ORDER BY total_size DESC, miner ASC NULLS FIRST
LIMIT 10
