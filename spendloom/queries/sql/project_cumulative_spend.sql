WITH wide AS (
    SELECT trim(producto_proyecto, ' ') AS project, {{amounts_or_zero}}
    FROM spend_history
    WHERE trim(tipo_act_proy, ' ') = '2' AND project <> ''
),
sums AS (SELECT project, anio, sum(COLUMNS('^(pim|devengado)$'))::DECIMAL(28,2) FROM ({{by_year}}) GROUP BY ALL),
spans AS (
    SELECT project, min(anio) AS since, max(anio) AS until
    FROM sums WHERE pim <> 0 OR devengado <> 0 GROUP BY ALL
),
runs AS (
    SELECT *, sum(devengado) OVER so_far AS cumulative, count(*) FILTER (devengado > 0) OVER so_far AS run
    FROM sums JOIN spans USING (project)
    WHERE anio BETWEEN since AND until
    WINDOW so_far AS (PARTITION BY project ORDER BY anio)
)
SELECT project AS producto_proyecto, anio, pim, devengado, cumulative::DECIMAL(28,2) AS cumulative,
       (count(*) FILTER (devengado <= 0) OVER (PARTITION BY project, run ORDER BY anio))::INT AS idle_years
FROM runs
