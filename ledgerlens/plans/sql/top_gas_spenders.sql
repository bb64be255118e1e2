-- Ten senders by exact sum of gas x gas_price, with their rows.
SELECT from_address AS address,
       sum(CAST(CAST(gas AS DECIMAL(38,0)) * CAST(gas_price AS DECIMAL(38,0)) AS DECIMAL(38,0)))
           AS fee_ceiling,
       count(*) AS tx_count
FROM ledger_tx WHERE gas IS NOT NULL AND gas_price IS NOT NULL
GROUP BY from_address
ORDER BY fee_ceiling DESC, address ASC
LIMIT 10
