-- Status counts of four-field 'Scamming' lines of the raw scam list.
WITH l AS (SELECT string_split(line, ',') AS f FROM export_lines WHERE starts_with(file_name, 'scams/'))
SELECT 'Scamming' AS category, regexp_replace(f[4], '\r$', '') AS status, count(*) AS report_count
FROM l WHERE len(f) = 4 AND f[3] = 'Scamming'
GROUP BY 2
ORDER BY report_count DESC, status ASC
