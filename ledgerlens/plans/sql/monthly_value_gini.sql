-- Per UTC month: Gini coefficient of exact positive totals received per address.
WITH t AS (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         to_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799),
g AS (SELECT month, to_address, sum(amount) AS total FROM t GROUP BY month, to_address
      HAVING sum(amount) > 0),
r AS (SELECT month, CAST(total AS DOUBLE) AS x,
             row_number() OVER (PARTITION BY month ORDER BY total) AS i,
             count(*) OVER (PARTITION BY month) AS n
      FROM g)
SELECT month, count(*) AS recipients,
       2 * sum(i * x) / (any_value(n) * sum(x)) - (any_value(n) + 1.0) / any_value(n) AS gini
FROM r GROUP BY month
