-- Monthly rows and exact amount by recipient kind.
WITH t AS (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         to_address,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799),
c AS (SELECT address, bool_or(is_erc20) AS e20, bool_or(is_erc721) AS e721
      FROM ledger_contracts GROUP BY address)
SELECT month,
       CASE WHEN c.e20 THEN 'erc20' WHEN c.e721 THEN 'erc721'
            WHEN c.address IS NOT NULL THEN 'contract' ELSE 'other' END AS kind,
       count(*) AS tx_count, sum(amount) AS total_value
FROM t LEFT JOIN c ON t.to_address = c.address
WHERE amount IS NOT NULL
GROUP BY 1, 2
