-- Addresses that each sent to the other, and those that sent to themselves.
WITH paid AS (
  SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount FROM ledger_tx)
  WHERE amount > 0),
s AS (
  SELECT from_address AS f, to_address AS t, sum(amount)::DECIMAL(38,0) AS sent, count(*) AS n, min(block_ts) AS lo, max(block_ts) AS hi
  FROM paid WHERE to_address <> '' GROUP BY ALL)
SELECT x.f AS address_a, x.t AS address_b, x.sent AS sent_ab, y.sent AS sent_ba,
       CASE WHEN x.f = x.t THEN x.n ELSE x.n + y.n END AS payments,
       least(x.sent, y.sent)::DOUBLE / greatest(x.sent, y.sent)::DOUBLE AS returned_share,
       least(x.lo, y.lo) AS first_ts, greatest(x.hi, y.hi) AS last_ts
FROM s x JOIN s y ON x.f = y.t AND x.t = y.f AND x.f <= x.t
