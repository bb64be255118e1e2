-- Per export file: header, empty, wrong-width, unparsable and CR-terminated lines.
WITH l AS (
  SELECT file_name, split_part(file_name, '/', 1) AS kind, ends_with(line, chr(13)) AS cr,
         regexp_replace(line, '\r$', '') AS text
  FROM export_lines),
f AS (
  SELECT *, string_split(text, ',') AS fs,
         CASE kind WHEN 'transactions' THEN 7 WHEN 'contracts' THEN 5
                   WHEN 'blocks' THEN 9 WHEN 'scams' THEN 4 END AS width,
         CASE kind WHEN 'transactions' THEN 'block_number' WHEN 'contracts' THEN 'address'
                   WHEN 'blocks' THEN 'number' WHEN 'scams' THEN 'id' END AS header
  FROM l),
c AS (
  SELECT *, coalesce(fs[1] = header, false) AS is_header, text = '' AS is_empty,
         coalesce(len(fs) = width, false) AS right_width,
         list_transform(fs, lambda x: regexp_full_match(x, '[ \t\r]*[+-]?[0-9]+[ \t\r]*')) AS ok
  FROM f)
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE NOT is_header AND is_empty) AS empty_lines,
       count(*) FILTER (WHERE NOT is_header AND NOT is_empty AND NOT right_width) AS bad_width,
       count(*) FILTER (WHERE NOT is_header AND right_width AND (
           (kind = 'transactions' AND NOT (ok[4] AND ok[7]))
           OR (kind = 'blocks' AND NOT (ok[4] AND ok[5] AND ok[7] AND ok[8])))) AS bad_numbers,
       count(*) FILTER (WHERE cr) AS cr_lines
FROM c GROUP BY file_name
