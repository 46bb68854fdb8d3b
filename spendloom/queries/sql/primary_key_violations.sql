WITH wide AS (FROM spend_bronze WHERE {{has_join_codes}} AND {{junk_cells}} = 0)
SELECT key_value, anio, tipo_monto, md5(key_value || anio || tipo_monto) AS fact_key,
       if(key_value IS NULL, 'null_key', 'repeated_key') AS problem,
       count(*) AS n_candidates, count(DISTINCT monto) AS n_amounts
FROM ({{nonzero_cells}})
WHERE sign > 0
GROUP BY key_value, anio, tipo_monto
HAVING key_value IS NULL OR n_candidates > 1
