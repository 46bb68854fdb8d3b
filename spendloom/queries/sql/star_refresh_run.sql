WITH lines AS (
    SELECT *, arrival_id IS NULL AS is_first,
           count(arrival_id) OVER (PARTITION BY key_value, sec_ejec, meta, fuente_financiamiento, especifica_det) > 0
               AS is_revised,
           bool_or(is_first) OVER (PARTITION BY sec_ejec, ejecutora) AS old_unit,
           bool_or(is_first) OVER (PARTITION BY departamento_ejecutora, provincia_ejecutora, distrito_ejecutora)
               AS old_place,
           bool_or(is_first) OVER (PARTITION BY generica, especifica_det) AS old_expense,
           bool_or(is_first) OVER (PARTITION BY actividad_accion_obra) AS old_activity
    FROM (FROM spend_bronze UNION ALL BY NAME FROM ({{newest_revisions}}))
),
numbered AS (
    SELECT *,
           dense_rank() OVER (ORDER BY old_unit DESC, sec_ejec, ejecutora)::INT AS id_institucion,
           dense_rank() OVER (
               ORDER BY old_place DESC, departamento_ejecutora, provincia_ejecutora, distrito_ejecutora
           )::INT AS id_geografia,
           dense_rank() OVER (ORDER BY old_expense DESC, generica, especifica_det)::INT AS id_clasificador,
           dense_rank() OVER (ORDER BY old_activity DESC, actividad_accion_obra)::INT AS id_programa
    FROM lines
),
wide AS (
    FROM (SELECT *, 'old' AS era FROM numbered WHERE is_first
          UNION ALL SELECT *, 'new' FROM numbered WHERE NOT (is_first AND is_revised))
    WHERE key_value IS NOT NULL AND {{has_join_codes}} AND {{junk_cells}} = 0
),
facts AS (
    SELECT era, {{fact_columns}} FROM ({{nonzero_cells}})
    WHERE sign > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY era, key_value, anio, tipo_monto
        ORDER BY is_annual, monto DESC, id_institucion, id_geografia, id_clasificador, id_programa
    )
)
SELECT * EXCLUDE (era, monto), if(era = 'new', monto, NULL) AS monto,
       max(if(era = 'old', facts.monto, NULL)) OVER same_key AS old_monto,
       CASE WHEN count(*) OVER same_key = 1 THEN if(era = 'new', 'inserted', 'deleted')
            WHEN count(DISTINCT (facts.monto, id_institucion, id_geografia, id_clasificador, id_programa))
                OVER same_key = 1 THEN 'kept'
            ELSE 'updated' END AS change_kind
FROM facts
WINDOW same_key AS (PARTITION BY fact_key)
QUALIFY era = min(era) OVER same_key
