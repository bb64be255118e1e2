-- Declared transaction count of each block version against delivered hashes.
WITH d AS (SELECT block_number, block_hash, any_value(tx_count) AS declared
           FROM ledger_blocks GROUP BY block_number, block_hash),
t AS (SELECT block_number, count(DISTINCT tx_hash) AS delivered FROM ledger_tx GROUP BY block_number)
SELECT d.block_number, d.block_hash, d.declared, coalesce(t.delivered, 0) AS delivered,
       CASE WHEN coalesce(t.delivered, 0) = d.declared THEN 'match'
            WHEN coalesce(t.delivered, 0) < d.declared THEN 'missing' ELSE 'extra' END AS status
FROM d LEFT JOIN t ON d.block_number = t.block_number
