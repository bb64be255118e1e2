-- Ten contracts receiving the most rows, with distinct senders.
SELECT to_address AS address, count(*) AS tx_count, count(DISTINCT from_address) AS senders
FROM ledger_tx
WHERE to_address IN (SELECT address FROM ledger_contracts)
GROUP BY to_address
ORDER BY tx_count DESC, address ASC
LIMIT 10
