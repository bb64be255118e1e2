-- Monthly transaction count straight from raw transaction lines.
WITH l AS (
  SELECT string_split(line, ',') AS f FROM export_lines WHERE starts_with(file_name, 'transactions/')),
t AS (
  SELECT CASE WHEN regexp_full_match(f[7], '[ \t\r]*[+-]?[0-9]+[ \t\r]*')
              THEN TRY_CAST(regexp_extract(f[7], '[+-]?[0-9]+') AS BIGINT) END AS ts
  FROM l WHERE len(f) = 7)
SELECT strftime(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS tx_count
FROM t WHERE ts BETWEEN -62135596800 AND 253402300799
GROUP BY 1
