-- Recipients with at least 1% of all rows (exact counts).
SELECT to_address AS address, count(*) AS est_count
FROM ledger_tx WHERE to_address IS NOT NULL
GROUP BY to_address
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ledger_tx)
