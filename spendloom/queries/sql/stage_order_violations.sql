WITH wide AS ({{typed_raw}}),
steps AS (
    SELECT sec_ejec, anio,
           unnest(['certificado', 'comprometido_anual', 'comprometido', 'devengado', 'girado']) AS stage,
           unnest([certificado, comp_anual, comp, devengado, girado])::DECIMAL(28,2)
               - unnest([pim, certificado, comp_anual, comp, devengado]) AS difference
    FROM ({{by_year}})
)
SELECT sec_ejec, anio, stage, count(*) AS n_lines, sum(difference)::DECIMAL(28,2) AS excess,
       max(difference)::DECIMAL(28,2) AS max_excess
FROM steps
WHERE difference > 0
GROUP BY ALL
