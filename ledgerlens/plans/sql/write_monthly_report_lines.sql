-- Monthly counts rendered as '"MM/YYYY"<TAB>count' lines.
SELECT '"' || strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') || '"'
       || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM ledger_tx WHERE block_ts BETWEEN -62135596800 AND 253402300799
GROUP BY strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y')
