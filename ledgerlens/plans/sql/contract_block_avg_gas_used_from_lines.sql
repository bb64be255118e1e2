-- Monthly mean gas used by contract-named blocks, from lines routed by field count.
WITH l AS (SELECT string_split(line, ',') AS f FROM export_lines),
named AS (SELECT f[4] AS k FROM l WHERE len(f) = 5),
b AS (
  SELECT f[1] AS k,
         CASE WHEN regexp_full_match(f[7], '[ \t\r]*[+-]?[0-9]+[ \t\r]*')
              THEN TRY_CAST(regexp_extract(f[7], '[+-]?[0-9]+') AS BIGINT) END AS gas_used,
         CASE WHEN regexp_full_match(f[8], '[ \t\r]*[+-]?[0-9]+[ \t\r]*')
              THEN TRY_CAST(regexp_extract(f[8], '[+-]?[0-9]+') AS BIGINT) END AS ts
  FROM l WHERE len(f) = 9),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts DESC, gas_used DESC) AS rn
                 FROM b WHERE gas_used IS NOT NULL AND ts IS NOT NULL AND k IN (SELECT k FROM named))
  WHERE rn = 1 AND gas_used <> 0 AND ts BETWEEN -62135596800 AND 253402300799)
SELECT strftime(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), '%m/%Y') AS month,
       CAST(sum(CAST(gas_used AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas_used
FROM best GROUP BY 1
