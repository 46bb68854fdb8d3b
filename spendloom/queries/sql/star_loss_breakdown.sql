WITH wide AS (
    SELECT *, key_value IS NULL OR n_junk > 0 AS is_rejected, {{has_join_codes}} AS joins
    FROM (SELECT *, {{junk_cells}} AS n_junk FROM spend_bronze)
)
SELECT anio, tipo_monto, fate, count(*) AS n_cells, sum(monto)::DECIMAL(28,2) AS total
FROM (
    SELECT *, CASE WHEN is_rejected THEN 'rejected_row'
                   WHEN NOT joins THEN 'null_dimension'
                   WHEN sign < 0 THEN 'negative'
                   WHEN row_number() OVER rivals = 1 THEN 'loaded'
                   ELSE 'key_conflict' END AS fate
    FROM ({{nonzero_cells}})
    WINDOW rivals AS (PARTITION BY key_value, anio, tipo_monto, is_rejected, joins, sign ORDER BY is_annual, monto DESC)
)
GROUP BY ALL
