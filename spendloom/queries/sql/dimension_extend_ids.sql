SELECT * EXCLUDE (n, is_new), row_number() OVER (ORDER BY is_new, sec_ejec, ejecutora)::INT AS id_institucion, is_new
FROM (
    SELECT DISTINCT ON (sec_ejec, ejecutora) arrival_id IS NOT NULL AS is_new, -count(*) AS n,
           sec_ejec, ejecutora, ejecutora_nombre, nivel_gobierno_nombre, sector_nombre, pliego_nombre
    FROM (FROM spend_bronze UNION ALL BY NAME FROM spend_revisions) GROUP BY ALL ORDER BY ALL
)
