-- Target table of each line by its raw field count.
SELECT line_id, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields,
       CASE len(string_split(line, ','))
            WHEN 7 THEN 'transactions' WHEN 5 THEN 'contracts'
            WHEN 9 THEN 'blocks' WHEN 4 THEN 'scams' END AS target
FROM export_lines
