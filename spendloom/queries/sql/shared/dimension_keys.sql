-- The natural key of each dimension as a list, one row per dimension.
unnest(['institucion', 'geografia', 'clasificador', 'programa']) AS dimension_name,
unnest([
    [sec_ejec, ejecutora], [departamento_ejecutora, provincia_ejecutora, distrito_ejecutora],
    [generica, especifica_det], [actividad_accion_obra]
]) AS codes
