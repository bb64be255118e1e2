-- Monthly rows with an empty or NULL recipient and their mean gas.
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS creations, count(*) FILTER (WHERE to_address IS NULL) AS null_recipient,
       CAST(sum(CAST(gas AS DECIMAL(38,0))) AS DOUBLE) / count(gas) AS avg_gas
FROM ledger_tx
WHERE (to_address IS NULL OR to_address = '')
  AND block_ts BETWEEN -62135596800 AND 253402300799
GROUP BY 1
