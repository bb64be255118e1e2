-- Loops of three payments, listed from their smallest address.
WITH paid AS (
  SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount FROM ledger_tx)
  WHERE amount > 0),
s AS (
  SELECT from_address AS f, to_address AS t, sum(amount)::DECIMAL(38,0) AS sent
  FROM paid WHERE to_address <> '' AND to_address <> from_address GROUP BY ALL)
SELECT x.f AS address_a, y.f AS address_b, z.f AS address_c, x.sent AS sent_ab, y.sent AS sent_bc, z.sent AS sent_ca,
       least(x.sent, y.sent, z.sent) AS circulated
FROM s x JOIN s y ON x.t = y.f JOIN s z ON y.t = z.f AND z.t = x.f
WHERE x.f < y.f AND x.f < z.f
