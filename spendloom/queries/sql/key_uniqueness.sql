SELECT table_name, key_columns, count(*) AS n_rows,
       count(DISTINCT parts) FILTER (list_count(parts) = len(parts)) AS n_keys,
       count(*) FILTER (list_count(parts) < len(parts)) AS n_null_rows, n_rows = n_keys AS is_primary_key
FROM (
    SELECT 'raw', 'key_value', [key_value] FROM spend_raw
    UNION ALL SELECT 'raw', 'key_value, sec_ejec, meta, fuente_financ, especifica_det',
                     [key_value, sec_ejec, meta, fuente_financ, especifica_det] FROM spend_raw
    UNION ALL SELECT 'gold', 'super_id', [super_id] FROM ({{staged_gold}})
    UNION ALL SELECT 'gold_unified', 'super_id', [super_id] FROM ({{unified_gold}})
) AS candidates (table_name, key_columns, parts)
GROUP BY table_name, key_columns
