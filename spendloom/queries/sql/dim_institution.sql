SELECT * EXCLUDE (n), row_number() OVER (ORDER BY sec_ejec, ejecutora)::INT AS id_institucion
FROM (
    SELECT DISTINCT ON (sec_ejec, ejecutora) -count(*) AS n,
           sec_ejec, ejecutora, ejecutora_nombre, nivel_gobierno_nombre, sector_nombre, pliego_nombre
    FROM spend_bronze GROUP BY ALL ORDER BY ALL
)
