WITH top_keys AS (
    SELECT key_value, count(*) AS repeticiones_id FROM spend_raw
    GROUP BY key_value HAVING repeticiones_id > 1
    ORDER BY repeticiones_id DESC, key_value NULLS LAST LIMIT 5
)
SELECT key_value, ejecutora_nombre, programa_ppto_nombre, meta, especifica_det_nombre, fuente_financ_nombre,
       repeticiones_id, rank() OVER (ORDER BY key_value, devengado_2024 DESC NULLS FIRST) AS sort_rank
FROM spend_raw JOIN top_keys USING (key_value)
