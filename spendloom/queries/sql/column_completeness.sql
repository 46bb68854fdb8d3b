WITH cells AS (
    SELECT row_no, column_name, cell IS NULL AS is_null, regexp_full_match(cell, ' *') AS is_empty,
           (cell LIKE ' %' OR cell LIKE '% ') AND NOT is_empty AS is_padded, length(cell) AS size
    FROM (SELECT row_number() OVER () AS row_no, * FROM spend_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
),
whole_rows AS (
    SELECT row_no, '*', bool_or(is_null), bool_or(is_empty), bool_or(is_padded), max(size) FROM cells GROUP BY row_no
)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (is_null) AS n_null, count(*) FILTER (is_empty) AS n_empty,
       count(*) FILTER (is_padded) AS n_padded, max(size)::INT AS max_length
FROM (FROM cells UNION ALL FROM whole_rows)
GROUP BY column_name
