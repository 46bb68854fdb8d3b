SELECT *,
       dense_rank() OVER (ORDER BY sec_ejec, ejecutora)::INT AS id_institucion,
       dense_rank() OVER (ORDER BY departamento_ejecutora, provincia_ejecutora, distrito_ejecutora)::INT
           AS id_geografia,
       dense_rank() OVER (ORDER BY generica, especifica_det)::INT AS id_clasificador,
       dense_rank() OVER (ORDER BY actividad_accion_obra)::INT AS id_programa
FROM spend_bronze
