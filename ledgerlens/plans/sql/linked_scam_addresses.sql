-- Reported addresses with common payers, by comparing all pairs.
WITH paid AS (
  SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount FROM ledger_tx)
  WHERE amount > 0),
e AS (SELECT DISTINCT to_address AS address, from_address AS payer FROM paid WHERE to_address IN (SELECT address FROM scam_reports)),
n AS (SELECT address, count(*) AS payers FROM e GROUP BY address),
p AS (
  SELECT a.address AS address_a, b.address AS address_b, count(*) AS shared
  FROM e a JOIN e b ON a.payer = b.payer AND a.address < b.address GROUP BY ALL)
SELECT address_a, address_b, shared, x.payers AS payers_a, y.payers AS payers_b,
       shared / (x.payers + y.payers - shared) AS similarity
FROM p JOIN n x ON x.address = address_a JOIN n y ON y.address = address_b
