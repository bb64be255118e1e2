-- Transactions per UTC month on one side of the fork cutoff.
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS tx_count
FROM ledger_tx
WHERE block_ts BETWEEN -62135596800 AND 253402300799 AND block_ts >= 1508131331
GROUP BY 1
