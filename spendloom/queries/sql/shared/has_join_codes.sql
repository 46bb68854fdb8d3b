-- Whether none of the eight dimension codes is null.
(sec_ejec || ejecutora || departamento_ejecutora || provincia_ejecutora || distrito_ejecutora
    || generica || especifica_det || actividad_accion_obra) IS NOT NULL
