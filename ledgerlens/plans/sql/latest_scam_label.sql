-- One row per reported address: category of its last report, report count.
SELECT address, arg_max_null(category, report_id) AS category, count(*) AS report_count
FROM scam_reports GROUP BY address
