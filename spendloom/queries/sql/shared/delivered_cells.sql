-- The positive cells of the usable revisions that match all four dimensions of bronze.
WITH known AS ({{bronze_with_ids}}),
wide AS (
    FROM (FROM spend_revisions WHERE key_value IS NOT NULL AND {{junk_cells}} = 0)
    NATURAL JOIN (SELECT DISTINCT sec_ejec, ejecutora, id_institucion FROM known)
    NATURAL JOIN (
        SELECT DISTINCT departamento_ejecutora, provincia_ejecutora, distrito_ejecutora, id_geografia FROM known
    )
    NATURAL JOIN (SELECT DISTINCT generica, especifica_det, id_clasificador FROM known)
    NATURAL JOIN (SELECT DISTINCT actividad_accion_obra, id_programa FROM known)
)
FROM ({{nonzero_cells}}) WHERE sign > 0
