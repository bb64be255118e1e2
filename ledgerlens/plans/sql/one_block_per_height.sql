-- One row per height: greatest (block_ts, gas_used, block_hash), NULL gas lowest.
SELECT block_number, block_hash, miner, difficulty, size, gas_limit, gas_used, block_ts, tx_count,
       copies
FROM (SELECT *, count(*) OVER (PARTITION BY block_number) AS copies,
             row_number() OVER (PARTITION BY block_number
                                ORDER BY block_ts DESC, gas_used DESC NULLS LAST,
                                         block_hash DESC) AS rn
      FROM ledger_blocks)
WHERE rn = 1
