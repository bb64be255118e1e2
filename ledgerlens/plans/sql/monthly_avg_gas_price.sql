-- Unweighted mean gas price per UTC month, zero prices included.
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
       CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / count(gas_price) AS avg_gas_price
FROM ledger_tx
WHERE block_ts BETWEEN -62135596800 AND 253402300799 AND gas_price IS NOT NULL
GROUP BY 1
