SELECT * EXCLUDE (n), row_number() OVER (ORDER BY dpto_cod, prov_cod, dist_cod)::INT AS id_geografia
FROM (
    SELECT DISTINCT ON (departamento_ejecutora, provincia_ejecutora, distrito_ejecutora) -count(*),
           COLUMNS('_ejecutora')
    FROM spend_bronze GROUP BY ALL ORDER BY ALL
) AS members (n, dpto_cod, dpto_nom, prov_cod, prov_nom, dist_cod, dist_nom)
