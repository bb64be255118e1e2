-- Reports, distinct addresses and four-field lines per (category, status).
SELECT category, status, count(*) AS reports, count(DISTINCT address) AS addresses,
       count(*) FILTER (WHERE extra IS NULL) AS four_field
FROM scam_reports GROUP BY category, status
