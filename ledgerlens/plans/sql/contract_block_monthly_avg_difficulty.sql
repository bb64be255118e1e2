-- Monthly mean difficulty of contract-creating heights, each height once, zeros dropped.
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
