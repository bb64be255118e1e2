-- Four-field 'Scamming' report lines per status, largest first.
SELECT category, status, count(*) AS report_count
FROM scam_reports WHERE extra IS NULL AND category = 'Scamming'
GROUP BY category, status
ORDER BY report_count DESC, status ASC NULLS FIRST
