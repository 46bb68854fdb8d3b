WITH bronze AS (
    WITH wide AS (
        SELECT {{descriptive}}, NULL::VARCHAR AS finalidad, {{amounts_or_zero}}
        FROM (FROM spend_bronze WHERE {{junk_cells}} = 0)
    )
    {{by_year}}
),
history AS (
    WITH wide AS (SELECT {{descriptive}}, {{amounts_or_zero}} FROM (FROM spend_history WHERE {{junk_cells}} = 0))
    {{by_year}}
),
raw AS (
    WITH wide AS (
        SELECT * RENAME (
            act_proy AS producto_proyecto, act_proy_nombre AS producto_proyecto_nombre,
            componente AS actividad_accion_obra, componente_nombre AS actividad_accion_obra_nombre,
            fuente_financ AS rubro, fuente_financ_nombre AS rubro_nombre,
            fuente_financ_agregada AS fuente_financiamiento,
            fuente_financ_agregada_nombre AS fuente_financiamiento_nombre,
            categ_gasto AS categoria_gasto, categ_gasto_nombre AS categoria_gasto_nombre
        )
        FROM ({{typed_raw}})
    )
    {{by_year}}
)
SELECT {{packed_labels}}
FROM (
    SELECT 'spend_bronze' AS source_table, * FROM bronze
    UNION ALL BY NAME SELECT 'spend_raw' AS source_table, * FROM raw
    UNION ALL BY NAME SELECT 'spend_history' AS source_table, * FROM history
)
WHERE list_sum([pia, pim, certificado, comp_anual, comp, devengado, girado]) > 0
