-- Ten scam categories by positive value, from raw transaction and scam-list lines.
WITH s AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM export_lines WHERE starts_with(file_name, 'scams/')),
labels AS (
  SELECT f[2] AS address, arg_max_null(f[3], (file_name, line_no)) AS category
  FROM s WHERE len(f) >= 3 GROUP BY f[2]),
l AS (SELECT string_split(line, ',') AS f FROM export_lines WHERE starts_with(file_name, 'transactions/')),
t AS (
  SELECT f[3] AS address,
         CASE WHEN regexp_full_match(f[4], '[ \t\r]*[+-]?[0-9]+[ \t\r]*')
              THEN TRY_CAST(regexp_extract(f[4], '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM l WHERE len(f) = 7)
SELECT category, sum(amount) AS total_value
FROM t JOIN labels USING (address)
WHERE amount > 0
GROUP BY category
ORDER BY total_value DESC, category ASC
LIMIT 10
