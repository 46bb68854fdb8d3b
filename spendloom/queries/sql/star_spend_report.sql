SELECT *, devengado::DOUBLE / nullif(sum(devengado) OVER (PARTITION BY dpto_cod, anio), 0)::DOUBLE AS department_share
FROM (
    SELECT departamento_ejecutora AS dpto_cod, generica, anio,
           sum(if(tipo_monto = 'PIM', monto, 0))::DECIMAL(28,2) AS pim,
           sum(if(tipo_monto = 'DEVENGADO', monto, 0))::DECIMAL(28,2) AS devengado,
           count(DISTINCT id_institucion) AS n_institutions, count(DISTINCT id_programa) AS n_activities
    FROM ({{winning_cells}})
    WHERE tipo_monto IN ('PIM', 'DEVENGADO')
    GROUP BY ALL
)
