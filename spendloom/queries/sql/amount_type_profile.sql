SELECT column_name, count(*) AS total_registros,
       count(*) FILTER (NOT regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) AS basura,
       count(*) FILTER (cell <> '' AND amount IS NULL) AS n_junk
FROM ({{raw_cells}})
GROUP BY column_name
