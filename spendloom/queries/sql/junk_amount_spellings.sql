SELECT cell AS junk_text, count(*) AS n_cells, list(DISTINCT column_name ORDER BY column_name) AS column_names
FROM ({{raw_cells}})
WHERE cell <> '' AND amount IS NULL
GROUP BY cell
