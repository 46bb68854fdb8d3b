WITH mentions (dimension_name, code_1, code_2, code_3, label) AS (
    SELECT 'geografia', departamento_ejecutora, provincia_ejecutora, distrito_ejecutora, distrito_ejecutora_nombre
    FROM spend_bronze
    UNION ALL SELECT 'institucion', sec_ejec, ejecutora, NULL, ejecutora_nombre FROM spend_bronze
    UNION ALL SELECT 'clasificador', generica, especifica_det, NULL, especifica_det_nombre FROM spend_bronze
    UNION ALL SELECT 'programa', actividad_accion_obra, NULL, NULL, actividad_accion_obra_nombre FROM spend_bronze
)
SELECT dimension_name, code_1, code_2, code_3, count(*) AS n_labels,
       count(DISTINCT translate(upper(trim(label, ' ')), 'ÁÉÍÓÚ', 'AEIOU')) AS n_cleaned,
       first(label ORDER BY n DESC, label) AS top_label, max(n) AS top_rows, sum(n)::BIGINT AS n_rows
FROM (SELECT *, count(*) AS n FROM mentions WHERE label IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING n_labels > 1
