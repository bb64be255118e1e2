-- Per recipient, exact totals before and after the cutoff and their change.
WITH t AS (
  SELECT to_address, block_ts,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx WHERE block_ts IS NOT NULL),
g AS (
  SELECT to_address AS address,
         coalesce(sum(amount) FILTER (WHERE block_ts < 1508131331), 0) AS before,
         coalesce(sum(amount) FILTER (WHERE block_ts >= 1508131331), 0) AS after
  FROM t WHERE amount IS NOT NULL GROUP BY to_address)
SELECT address, CAST(before AS DECIMAL(38,0)) AS before, CAST(after AS DECIMAL(38,0)) AS after,
       CAST(after - before AS DECIMAL(38,0)) AS change
FROM g
