-- Distinct contract addresses per creation month, by token interface.
WITH c AS (SELECT DISTINCT ON (address) * FROM ledger_contracts)
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_ts / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS contracts, count(*) FILTER (WHERE is_erc20) AS erc20,
       count(*) FILTER (WHERE is_erc721) AS erc721
FROM c WHERE block_ts BETWEEN -62135596800 AND 253402300799
GROUP BY 1
