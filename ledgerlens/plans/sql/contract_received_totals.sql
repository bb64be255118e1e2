-- Every contract address with a nonzero exact total, with token flags.
WITH t AS (
  SELECT to_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx),
r AS (SELECT to_address AS address, sum(amount) AS total_value, count(*) AS tx_count
      FROM t WHERE amount IS NOT NULL GROUP BY to_address),
c AS (SELECT address, coalesce(bool_or(is_erc20), false) AS is_erc20,
             coalesce(bool_or(is_erc721), false) AS is_erc721
      FROM ledger_contracts GROUP BY address)
SELECT r.address, r.total_value, r.tx_count, c.is_erc20, c.is_erc721
FROM r JOIN c ON r.address = c.address
WHERE r.total_value <> 0
