WITH wide AS (
    FROM (SELECT * RENAME (componente AS actividad_accion_obra) FROM spend_raw)
    WHERE key_value IS NOT NULL AND {{has_join_codes}} AND {{junk_cells}} = 0
),
cells AS (
    SELECT 'silver' AS route, anio, measure, amount FROM ({{raw_cells}})
    UNION ALL
    SELECT 'star', anio, lower(tipo_monto), first(monto ORDER BY is_annual, monto DESC)
    FROM ({{nonzero_cells}}) WHERE sign > 0 GROUP BY key_value, anio, tipo_monto
    UNION ALL
    SELECT route, anio, regexp_replace(measure, '^comp', 'comprometido'), amount
    FROM (
        SELECT 'staged' AS route, * FROM ({{staged_gold}})
        UNION ALL BY NAME SELECT 'unified' AS route, * FROM ({{unified_gold}})
    )
    UNPIVOT (amount FOR measure IN (pia, pim, certificado, comp_anual, comp, devengado, girado))
)
SELECT anio, measure, coalesce(COLUMNS(* EXCLUDE (anio, measure)), 0)::DECIMAL(28,2)
FROM cells PIVOT (sum(amount) FOR route IN ('silver', 'unified', 'staged', 'star'))
