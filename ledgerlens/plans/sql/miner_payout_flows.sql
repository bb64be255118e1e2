-- Exact amounts and rows from miner addresses to each recipient.
WITH t AS (
  SELECT from_address, to_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx)
SELECT from_address AS miner, to_address, count(*) AS tx_count, sum(amount) AS total_value
FROM t
WHERE amount IS NOT NULL AND from_address IN (SELECT miner FROM ledger_blocks)
GROUP BY from_address, to_address
