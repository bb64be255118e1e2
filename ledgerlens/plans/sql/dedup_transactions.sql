-- One row per hash: the earliest delivery, with the number of copies.
SELECT tx_hash, block_number, from_address, to_address, value, gas, gas_price, block_ts,
       ingest_ts, copies
FROM (SELECT *, count(*) OVER (PARTITION BY tx_hash) AS copies,
             row_number() OVER (PARTITION BY tx_hash ORDER BY ingest_ts, block_number NULLS FIRST,
                 from_address NULLS FIRST, to_address NULLS FIRST, value NULLS FIRST, gas NULLS FIRST,
                 gas_price NULLS FIRST, block_ts NULLS FIRST) AS rn
      FROM ledger_tx)
WHERE rn = 1
