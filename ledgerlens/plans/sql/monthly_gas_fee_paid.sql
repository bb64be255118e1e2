-- Exact fees per UTC month of each hash's first delivery.
WITH f AS (
  SELECT * FROM ledger_tx
  QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY ingest_ts, block_ts DESC NULLS LAST, gas_price DESC NULLS LAST) = 1), r AS (SELECT tx_hash, max(status) AS status, max(gas_used) AS gas_used FROM ledger_receipts GROUP BY tx_hash),
fees AS (
  SELECT strftime(make_timestamp(block_ts * 1000000), '%m/%Y') AS month, r.gas_used::HUGEINT * f.gas_price AS fee
  FROM f LEFT JOIN r USING (tx_hash) WHERE block_ts BETWEEN -62135596800 AND 253402300799)
SELECT month, coalesce(sum(fee), 0)::DECIMAL(38,0) AS fee_paid, count(fee) AS tx_count,
       count(*) - count(fee) AS unknown_fee
FROM fees GROUP BY month
