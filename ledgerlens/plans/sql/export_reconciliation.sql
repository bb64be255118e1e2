WITH lines AS (
  SELECT split_part(file_name, '/', 1) AS dataset, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM ledger_text
),
sides AS (
  SELECT dataset, f, 1 AS l, 0 AS r FROM lines
  WHERE (dataset = 'transactions' AND len(f) = 7 AND f[1] <> 'block_number')
     OR (dataset = 'contracts' AND len(f) = 5 AND f[1] <> 'address')
     OR (dataset = 'blocks' AND len(f) = 9 AND f[1] <> 'number')
  UNION ALL
  SELECT 'transactions', [coalesce(block_number::VARCHAR, ''), coalesce(from_address, ''), coalesce(to_address, ''),
         coalesce(value, ''), coalesce(gas::VARCHAR, ''), coalesce(gas_price::VARCHAR, ''),
         coalesce(block_ts::VARCHAR, '')], 0, 1 FROM ledger_tx
  UNION ALL
  SELECT 'contracts', [coalesce(address, ''), CASE is_erc20 WHEN true THEN 'True' WHEN false THEN 'False' ELSE '' END,
         CASE is_erc721 WHEN true THEN 'True' WHEN false THEN 'False' ELSE '' END, coalesce(block_number, ''),
         coalesce(block_ts::VARCHAR, '')], 0, 1 FROM ledger_contracts
  UNION ALL
  SELECT 'blocks', [coalesce(block_number::VARCHAR, ''), coalesce(block_hash, ''), coalesce(miner, ''),
         coalesce(difficulty::VARCHAR, ''), coalesce(size::VARCHAR, ''), coalesce(gas_limit::VARCHAR, ''),
         coalesce(gas_used::VARCHAR, ''), coalesce(block_ts::VARCHAR, ''), coalesce(tx_count::VARCHAR, '')], 0, 1
  FROM ledger_blocks
),
per_text AS (SELECT dataset, f, sum(l) AS l, sum(r) AS r FROM sides GROUP BY ALL)
SELECT dataset, f[CASE dataset WHEN 'contracts' THEN 4 ELSE 1 END] AS block_number, sum(l)::BIGINT AS text_lines,
       sum(r)::BIGINT AS table_rows, sum(greatest(l - r, 0))::BIGINT AS missing_rows,
       sum(greatest(r - l, 0))::BIGINT AS extra_rows
FROM per_text GROUP BY 1, 2 HAVING sum(l) > 0
