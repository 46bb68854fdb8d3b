SELECT count(DISTINCT id_institucion) AS total_entidades, count(DISTINCT id_geografia) AS total_puntos_geograficos,
       count(DISTINCT id_clasificador) AS total_tipos_gasto,
       count(DISTINCT id_programa) AS total_programas_presupuestales
FROM ({{bronze_with_ids}})
