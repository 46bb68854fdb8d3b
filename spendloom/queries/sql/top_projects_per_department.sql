SELECT departamento_meta, anio,
       row_number() OVER (PARTITION BY departamento_meta, anio ORDER BY devengado DESC, act_proy)::INT AS place,
       act_proy, act_proy_nombre, pim, devengado
FROM (
    SELECT departamento_meta, anio, act_proy, max(act_proy_nombre) AS act_proy_nombre,
           sum(COLUMNS('^(pim|devengado)$'))::DECIMAL(28,2)
    FROM ({{staged_gold}})
    WHERE tipo_act_proy = '2' AND act_proy <> ''
    GROUP BY ALL
)
QUALIFY place <= 10
