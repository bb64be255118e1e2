-- Per UTC month, rows before and from the fork cutoff.
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) FILTER (WHERE block_ts < 1508131331) AS before,
       count(*) FILTER (WHERE block_ts >= 1508131331) AS after,
       count(*) AS total
FROM ledger_tx
WHERE block_ts BETWEEN -62135596800 AND 253402300799
GROUP BY 1
