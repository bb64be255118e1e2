-- Output rows of each of the sixteen analyses written by the one-shot run.
SELECT 'monthly_tx_count' AS analysis, count(*) AS rows FROM (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         count(*) AS tx_count
  FROM ledger_tx
  WHERE block_ts BETWEEN -62135596800 AND 253402300799
  GROUP BY 1
) AS monthly_tx_count
UNION ALL
SELECT 'monthly_avg_value' AS analysis, count(*) AS rows FROM (
  WITH t AS (
    SELECT block_ts,
           CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
                THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
    FROM ledger_tx
    WHERE block_ts BETWEEN -62135596800 AND 253402300799)
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_value
  FROM t WHERE amount IS NOT NULL
  GROUP BY 1
) AS monthly_avg_value
UNION ALL
SELECT 'top_contracts_by_value' AS analysis, count(*) AS rows FROM (
  WITH t AS (
    SELECT to_address,
           CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
                THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
    FROM ledger_tx),
  r AS (SELECT to_address AS address, sum(amount) AS total_value
        FROM t WHERE amount IS NOT NULL GROUP BY to_address)
  SELECT address, total_value FROM r
  WHERE total_value <> 0 AND address IN (SELECT address FROM ledger_contracts)
  ORDER BY total_value DESC, address ASC NULLS FIRST
  LIMIT 10
) AS top_contracts_by_value
UNION ALL
SELECT 'top_contract_listings_by_value' AS analysis, count(*) AS rows FROM (
  WITH t AS (
    SELECT to_address,
           CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
                THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
    FROM ledger_tx),
  r AS (SELECT to_address AS address, sum(amount) AS total_value
        FROM t WHERE amount IS NOT NULL GROUP BY to_address)
  SELECT r.address, r.total_value FROM r JOIN ledger_contracts c ON r.address = c.address
  ORDER BY total_value DESC, address ASC NULLS FIRST
  LIMIT 10
) AS top_contract_listings_by_value
UNION ALL
SELECT 'top_miners_by_block_size' AS analysis, count(*) AS rows FROM (
  SELECT miner, sum(CAST(size AS DECIMAL(38,0))) AS total_size
  FROM ledger_blocks WHERE size > 0
  GROUP BY miner
  ORDER BY total_size DESC, miner ASC NULLS FIRST
  LIMIT 10
) AS top_miners_by_block_size
UNION ALL
SELECT 'pre_fork_monthly_tx_count' AS analysis, count(*) AS rows FROM (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         count(*) AS tx_count
  FROM ledger_tx
  WHERE block_ts BETWEEN -62135596800 AND 253402300799 AND block_ts < 1508131331
  GROUP BY 1
) AS pre_fork_monthly_tx_count
UNION ALL
SELECT 'post_fork_monthly_tx_count' AS analysis, count(*) AS rows FROM (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         count(*) AS tx_count
  FROM ledger_tx
  WHERE block_ts BETWEEN -62135596800 AND 253402300799 AND block_ts >= 1508131331
  GROUP BY 1
) AS post_fork_monthly_tx_count
UNION ALL
SELECT 'pre_fork_monthly_avg_value' AS analysis, count(*) AS rows FROM (
  WITH t AS (
    SELECT block_ts,
           CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
                THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
    FROM ledger_tx
    WHERE block_ts BETWEEN -62135596800 AND 253402300799 AND block_ts < 1508131331)
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_value
  FROM t WHERE amount IS NOT NULL
  GROUP BY 1
) AS pre_fork_monthly_avg_value
UNION ALL
SELECT 'post_fork_monthly_avg_value' AS analysis, count(*) AS rows FROM (
  WITH t AS (
    SELECT block_ts,
           CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
                THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
    FROM ledger_tx
    WHERE block_ts BETWEEN -62135596800 AND 253402300799 AND block_ts >= 1508131331)
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_value
  FROM t WHERE amount IS NOT NULL
  GROUP BY 1
) AS post_fork_monthly_avg_value
UNION ALL
SELECT 'post_fork_top_recipients' AS analysis, count(*) AS rows FROM (
  WITH t AS (
    SELECT to_address,
           CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
                THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
    FROM ledger_tx WHERE block_ts >= 1508131331)
  SELECT to_address AS address, sum(amount) AS total_value
  FROM t WHERE amount IS NOT NULL
  GROUP BY to_address
  ORDER BY total_value DESC, address ASC NULLS FIRST
  LIMIT 10
) AS post_fork_top_recipients
UNION ALL
SELECT 'monthly_avg_gas_price' AS analysis, count(*) AS rows FROM (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / count(gas_price) AS avg_gas_price
  FROM ledger_tx
  WHERE block_ts BETWEEN -62135596800 AND 253402300799 AND gas_price IS NOT NULL
  GROUP BY 1
) AS monthly_avg_gas_price
UNION ALL
SELECT 'contract_block_monthly_avg_difficulty' AS analysis, count(*) AS rows FROM (
  WITH named AS (
    SELECT * FROM ledger_blocks
    WHERE CAST(block_number AS VARCHAR) IN (SELECT block_number FROM ledger_contracts
                                            WHERE block_number IS NOT NULL)
      AND difficulty IS NOT NULL),
  best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY block_number
                                   ORDER BY block_ts DESC, difficulty DESC) AS rn FROM named)
           WHERE rn = 1 AND difficulty <> 0 AND block_ts BETWEEN -62135596800 AND 253402300799)
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         CAST(sum(CAST(difficulty AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_difficulty
  FROM best GROUP BY 1
) AS contract_block_monthly_avg_difficulty
UNION ALL
SELECT 'contract_block_monthly_avg_gas_used' AS analysis, count(*) AS rows FROM (
  WITH named AS (
    SELECT * FROM ledger_blocks
    WHERE CAST(block_number AS VARCHAR) IN (SELECT block_number FROM ledger_contracts
                                            WHERE block_number IS NOT NULL)
      AND gas_used IS NOT NULL),
  best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY block_number
                                   ORDER BY block_ts DESC, gas_used DESC) AS rn FROM named)
           WHERE rn = 1 AND gas_used <> 0 AND block_ts BETWEEN -62135596800 AND 253402300799)
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         CAST(sum(CAST(gas_used AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas_used
  FROM best GROUP BY 1
) AS contract_block_monthly_avg_gas_used
UNION ALL
SELECT 'top_scam_categories_by_value' AS analysis, count(*) AS rows FROM (
  WITH labels AS (
    SELECT address, arg_max_null(category, report_id) AS category FROM scam_reports GROUP BY address),
  t AS (
    SELECT to_address,
           CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
                THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
    FROM ledger_tx)
  SELECT category, sum(amount) AS total_value
  FROM t JOIN labels ON t.to_address = labels.address
  WHERE amount > 0 AND category IS NOT NULL
  GROUP BY category
  ORDER BY total_value DESC, category ASC NULLS FIRST
  LIMIT 10
) AS top_scam_categories_by_value
UNION ALL
SELECT 'monthly_scam_tx_count' AS analysis, count(*) AS rows FROM (
  WITH labels AS (
    SELECT address, arg_max_null(category, report_id) AS category FROM scam_reports GROUP BY address),
  t AS (
    SELECT block_ts, to_address,
           CASE WHEN regexp_full_match(value, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
                THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS DECIMAL(38,0)) END AS amount
    FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799)
  SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
         count(*) AS tx_count
  FROM t
  WHERE amount > 0 AND to_address IN (SELECT address FROM labels WHERE category = 'Scamming')
  GROUP BY 1
) AS monthly_scam_tx_count
UNION ALL
SELECT 'scam_status_counts' AS analysis, count(*) AS rows FROM (
  SELECT category, status, count(*) AS report_count
  FROM scam_reports WHERE extra IS NULL AND category = 'Scamming'
  GROUP BY category, status
  ORDER BY report_count DESC, status ASC NULLS FIRST
) AS scam_status_counts
