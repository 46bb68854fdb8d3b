SELECT {{fact_columns}}, arrival_id
FROM ({{delivered_cells}})
QUALIFY 1 = row_number() OVER (PARTITION BY key_value, anio, tipo_monto ORDER BY arrival_id, is_annual)
