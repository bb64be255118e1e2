-- The first delivery of each hash, with a broken time taken from milliseconds or the block.
WITH first AS (
  SELECT * FROM ledger_tx
  QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY ingest_ts, block_ts DESC NULLS LAST,
    block_number DESC NULLS LAST, from_address DESC NULLS LAST, to_address DESC NULLS LAST,
    value DESC NULLS LAST, gas DESC NULLS LAST, gas_price DESC NULLS LAST) = 1),
heights AS (
  SELECT block_number, block_ts AS height_ts FROM ledger_blocks
  QUALIFY row_number() OVER (PARTITION BY block_number
    ORDER BY block_ts DESC, gas_used DESC NULLS LAST, block_hash DESC) = 1),
timed AS (
  SELECT *, CASE WHEN block_ts BETWEEN 1438000000 AND 1600000000 THEN 'given'
                 WHEN block_ts // 1000 BETWEEN 1438000000 AND 1600000000 THEN 'milliseconds'
                 WHEN height_ts BETWEEN 1438000000 AND 1600000000 THEN 'block'
                 ELSE 'none' END AS time_source
  FROM first LEFT JOIN heights USING (block_number))
SELECT tx_hash, block_number, from_address, to_address,
       CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
            THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount,
       gas, gas_price,
       CASE time_source WHEN 'given' THEN block_ts WHEN 'milliseconds' THEN block_ts // 1000
                        WHEN 'block' THEN height_ts END AS block_ts,
       time_source
FROM timed
