-- Per contract and UTC day: distinct senders and rows.
SELECT to_address AS address,
       DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER) AS day,
       count(DISTINCT from_address) AS senders, count(*) AS tx_count
FROM ledger_tx
WHERE block_ts BETWEEN -62135596800 AND 253402300799
  AND to_address IN (SELECT address FROM ledger_contracts)
GROUP BY 1, 2
