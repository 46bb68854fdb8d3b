WITH repeated AS (SELECT {{descriptive}} FROM spend_raw QUALIFY count(key_value) OVER (PARTITION BY key_value) > 1),
groups AS (
    SELECT key_value, column_name, count(DISTINCT [cell]) AS n_values
    FROM repeated UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE key_value)))
    GROUP BY ALL
)
SELECT column_name, count(*) AS n_repeated_keys, count(*) FILTER (n_values > 1) AS n_varying_keys,
       max(n_values) AS max_values
FROM groups
GROUP BY column_name
