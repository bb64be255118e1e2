-- Reported addresses never seen as a recipient.
SELECT address, arg_max_null(category, report_id) AS category, count(*) AS reports
FROM scam_reports
WHERE address NOT IN (SELECT to_address FROM ledger_tx WHERE to_address IS NOT NULL)
GROUP BY address
