-- Distinct hashes per UTC month of their first delivery.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_hash ORDER BY ingest_ts, block_ts NULLS FIRST) AS rn
                          FROM ledger_tx) WHERE rn = 1)
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS tx_count
FROM f WHERE block_ts BETWEEN -62135596800 AND 253402300799
GROUP BY 1
