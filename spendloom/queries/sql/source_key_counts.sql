SELECT key_value, sec_ejec, meta, fuente_financ, especifica_det,
       count(*) OVER (PARTITION BY key_value) AS repeticiones_id
FROM spend_raw
