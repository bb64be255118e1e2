-- Per UTC month the ten recipients with the largest exact totals, ranked.
WITH t AS (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         to_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799),
g AS (SELECT month, to_address AS address, sum(amount) AS total_value
      FROM t WHERE amount IS NOT NULL GROUP BY month, to_address),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month
                     ORDER BY total_value DESC, address ASC NULLS FIRST) AS INTEGER) AS rank FROM g)
SELECT month, rank, address, total_value FROM r WHERE rank <= 10
