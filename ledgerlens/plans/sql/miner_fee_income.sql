-- Fees and blocks per month and miner; a height counts once.
WITH f AS (
  SELECT * FROM ledger_tx
  QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY ingest_ts, block_number DESC NULLS LAST, gas_price DESC NULLS LAST) = 1), r AS (SELECT tx_hash, max(status) AS status, max(gas_used) AS gas_used FROM ledger_receipts GROUP BY tx_hash),
h AS (
  SELECT * FROM ledger_blocks
  QUALIFY row_number() OVER (PARTITION BY block_number
                             ORDER BY block_ts DESC NULLS LAST, gas_used DESC NULLS LAST, block_hash DESC) = 1),
b AS (
  SELECT block_number, count(*) AS n, sum(r.gas_used::HUGEINT * f.gas_price) AS fee
  FROM f LEFT JOIN r USING (tx_hash) GROUP BY block_number),
m AS (
  SELECT strftime(make_timestamp(h.block_ts * 1000000), '%m/%Y') AS month, miner, count(*) AS blocks, coalesce(sum(n), 0) AS tx_count,
         coalesce(sum(fee), 0) AS fees
  FROM h LEFT JOIN b USING (block_number) WHERE h.block_ts BETWEEN -62135596800 AND 253402300799 GROUP BY ALL)
SELECT month, miner, blocks, tx_count, fees::DECIMAL(38,0) AS fees,
       CASE WHEN sum(fees) OVER (PARTITION BY month) <> 0
            THEN fees::DOUBLE / (sum(fees) OVER (PARTITION BY month))::DOUBLE END AS fee_share
FROM m
