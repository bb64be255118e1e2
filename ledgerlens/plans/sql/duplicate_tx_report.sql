-- Hashes delivered more than once and how the copies differ.
SELECT tx_hash, count(*) AS copies,
       count(DISTINCT (block_number, from_address, to_address, value, gas, gas_price, block_ts,
                       ingest_ts)) AS distinct_rows,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest,
       count(DISTINCT (block_number, from_address, to_address, value, gas, gas_price, block_ts)) > 1
           AS content_differs
FROM ledger_tx GROUP BY tx_hash HAVING count(*) >= 2
