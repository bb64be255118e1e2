-- Outcome and fee of each transaction that has a receipt.
WITH f AS (
  SELECT * FROM ledger_tx
  QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY ingest_ts, block_ts DESC NULLS LAST, gas_price DESC NULLS LAST) = 1), r AS (SELECT tx_hash, max(status) AS status, max(gas_used) AS gas_used FROM ledger_receipts GROUP BY tx_hash)
SELECT tx_hash, block_ts, CASE status WHEN 1 THEN 'ok' WHEN 0 THEN 'failed' ELSE 'unknown' END AS outcome,
       (r.gas_used::HUGEINT * f.gas_price)::DECIMAL(38,0) AS fee
FROM f JOIN r USING (tx_hash)
