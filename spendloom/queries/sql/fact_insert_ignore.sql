SELECT {{fact_columns}}, arrival_id
FROM (FROM ({{winning_cells}}) UNION ALL BY NAME FROM ({{delivered_cells}}))
QUALIFY 1 = row_number() OVER (
    PARTITION BY key_value, anio, tipo_monto ORDER BY arrival_id IS NOT NULL, is_annual, arrival_id
)
