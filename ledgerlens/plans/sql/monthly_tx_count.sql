-- Transactions per UTC month; rows without a usable time are left out.
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS tx_count
FROM ledger_tx
WHERE block_ts BETWEEN -62135596800 AND 253402300799
GROUP BY 1
