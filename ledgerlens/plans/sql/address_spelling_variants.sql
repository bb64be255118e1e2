-- Normal forms (lower case, trimmed) written in two or more raw spellings.
WITH raw AS (
  SELECT from_address AS a FROM ledger_tx UNION ALL
  SELECT to_address FROM ledger_tx UNION ALL
  SELECT address FROM ledger_contracts UNION ALL
  SELECT address FROM scam_reports),
v AS (SELECT lower(regexp_replace(a, '^\s+|\s+$', '', 'g')) AS normal_address, a FROM raw
      WHERE a IS NOT NULL AND a <> '')
SELECT normal_address, list_sort(list(DISTINCT a)) AS spellings, count(*) AS occurrences
FROM v GROUP BY normal_address
HAVING count(DISTINCT a) >= 2
