SELECT check_name, n_rows, n_rows - n_matched AS n_orphans
FROM (
    SELECT count(*) AS n_rows, count(sec_ejec) AS sec_ejec, count(sec_ejec || ejecutora) AS institucion,
           count(departamento_ejecutora || provincia_ejecutora || distrito_ejecutora) AS geografia,
           count(generica || especifica_det) AS clasificador, count(actividad_accion_obra) AS programa,
           count(*) FILTER ({{has_join_codes}}) AS "all"
    FROM spend_bronze
) UNPIVOT (n_matched FOR check_name IN (COLUMNS(* EXCLUDE n_rows)))
