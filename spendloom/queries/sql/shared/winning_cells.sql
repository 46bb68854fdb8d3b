-- The bronze cells that become facts, with all columns of their rows.
WITH wide AS (FROM ({{bronze_with_ids}}) WHERE key_value IS NOT NULL AND {{has_join_codes}} AND {{junk_cells}} = 0)
FROM ({{nonzero_cells}})
WHERE sign > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY key_value, anio, tipo_monto
    ORDER BY is_annual, monto DESC, id_institucion, id_geografia, id_clasificador, id_programa
)
