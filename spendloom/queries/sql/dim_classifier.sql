SELECT * EXCLUDE (n), row_number() OVER (ORDER BY generica, especifica_det)::INT AS id_clasificador
FROM (
    SELECT DISTINCT ON (generica, especifica_det) -count(*) AS n,
           COLUMNS('^generica|^especifica_det'), categoria_gasto_nombre
    FROM spend_bronze GROUP BY ALL ORDER BY ALL
)
