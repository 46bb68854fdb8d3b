WITH wide AS (FROM spend_history WHERE {{junk_cells}} = 0)
SELECT key_value, sec_ejec, meta, fuente_financiamiento, especifica_det, anio,
       upper(column_name[7:-6]) AS tipo_monto, monto
FROM ({{nonzero_cells}})
WHERE sign > 0
