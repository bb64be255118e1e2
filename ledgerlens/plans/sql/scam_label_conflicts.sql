-- Addresses whose reports disagree on category or status.
SELECT address, count(*) AS reports,
       list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories,
       list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses,
       arg_max_null(category, report_id) AS latest_category
FROM scam_reports GROUP BY address
HAVING count(DISTINCT category) >= 2 OR count(DISTINCT status) >= 2
