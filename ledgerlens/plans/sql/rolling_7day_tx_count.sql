-- Daily rows on a gap-free calendar with the trailing seven-day sum.
WITH d AS (
  SELECT DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER) AS day, count(*) AS tx_count
  FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799 GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT cal.day, coalesce(d.tx_count, 0) AS tx_count,
       (SELECT coalesce(sum(d2.tx_count), 0) FROM d d2
        WHERE d2.day BETWEEN cal.day - 6 AND cal.day) AS rolling_7d
FROM cal LEFT JOIN d ON cal.day = d.day
