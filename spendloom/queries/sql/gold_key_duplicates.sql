SELECT super_id, count(*) AS repeticiones,
       count(DISTINCT [key_value, sec_ejec, meta, fuente_financ, especifica_det, anio::VARCHAR]) AS n_identities
FROM ({{staged_gold}})
GROUP BY super_id
HAVING repeticiones > 1
