SELECT * EXCLUDE (n), row_number() OVER (ORDER BY actividad_cod)::INT AS id_programa
FROM (
    SELECT DISTINCT ON (actividad_accion_obra) -count(*),
           COLUMNS('^actividad_accion_obra'), producto_proyecto_nombre, programa_ppto_nombre
    FROM spend_bronze GROUP BY ALL ORDER BY ALL
) AS members (n, actividad_cod, actividad_nom)
