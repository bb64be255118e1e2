-- Exact received minus sent per address over valid amounts.
WITH t AS (
  SELECT from_address, to_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx),
roles AS (
  SELECT to_address AS address, amount AS rec, CAST(0 AS DECIMAL(38,0)) AS snt FROM t
  WHERE amount IS NOT NULL AND to_address IS NOT NULL AND to_address <> ''
  UNION ALL
  SELECT from_address, CAST(0 AS DECIMAL(38,0)), amount FROM t WHERE amount IS NOT NULL)
SELECT address, CAST(sum(rec) AS DECIMAL(38,0)) AS received, CAST(sum(snt) AS DECIMAL(38,0)) AS sent,
       CAST(sum(rec) - sum(snt) AS DECIMAL(38,0)) AS net
FROM roles GROUP BY address
