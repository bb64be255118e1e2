-- Ten largest balances at the end of each month with transfers.
WITH t AS (
  SELECT from_address, to_address,
         date_trunc('month', make_timestamp(block_ts * 1000000)) AS m,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799),
changes AS (
  SELECT address, m, sum(amount) AS change FROM (
    SELECT to_address AS address, m, amount FROM t WHERE to_address <> ''
    UNION ALL SELECT from_address, m, -amount FROM t)
  WHERE amount IS NOT NULL GROUP BY address, m),
balances AS (
  SELECT months.m, address, sum(change) AS balance
  FROM (SELECT DISTINCT m FROM changes) months JOIN changes ON changes.m <= months.m
  GROUP BY months.m, address)
SELECT strftime(m, '%m/%Y') AS month, rank, address, CAST(balance AS DECIMAL(38,0)) AS balance
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY m ORDER BY balance DESC, address) AS INT) AS rank
      FROM balances WHERE balance > 0)
WHERE rank <= 10
