SELECT *, if(sum(pim) OVER sources > 0, pim::DOUBLE / (sum(pim) OVER sources)::DOUBLE, NULL) AS pim_share,
       rank() OVER (sources ORDER BY pim DESC) = 1 AS is_main
FROM (
    SELECT anio, nivel_gobierno, departamento_ejecutora, fuente_financ_agregada,
           sum(COLUMNS('^(pim|devengado)$'))::DECIMAL(28,2)
    FROM ({{staged_gold}})
    GROUP BY ALL
)
WINDOW sources AS (PARTITION BY anio, nivel_gobierno, departamento_ejecutora)
