WITH repeated AS (FROM ({{filtered}}) QUALIFY count(key_value) OVER (PARTITION BY key_value) > 1)
FROM (SELECT count(DISTINCT COLUMNS(*)) FROM (
    SELECT sec_ejec, meta, fuente_financ_nombre, especifica_det_nombre, key_value FROM repeated
)) AS counts (ejecutoras_distintas, metas_distintas, fuentes_distintas, especificas_distintas, total_ids_unicos)
