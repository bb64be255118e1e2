-- Ten contracts by exact value received, from lines routed by field count.
WITH l AS (SELECT string_split(line, ',') AS f FROM export_lines),
t AS (
  SELECT f[3] AS address,
         CASE WHEN regexp_full_match(f[4], '[ \t\r]*[+-]?[0-9]+[ \t\r]*')
              THEN TRY_CAST(regexp_extract(f[4], '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM l WHERE len(f) = 7),
c AS (SELECT f[1] AS address FROM l WHERE len(f) = 5),
r AS (SELECT address, sum(amount) AS total_value FROM t WHERE amount IS NOT NULL GROUP BY address)
SELECT address, total_value FROM r
WHERE total_value <> 0 AND address IN (SELECT address FROM c)
ORDER BY total_value DESC, address ASC
LIMIT 10
