WITH raw AS (
    WITH wide AS (SELECT key_value, {{amounts_or_zero}} FROM (SELECT DISTINCT * FROM spend_raw))
    SELECT key_value, anio, sum(COLUMNS('^(pim|devengado)$'))::DECIMAL(28,2) AS '\1_raw' FROM ({{by_year}}) GROUP BY ALL
),
history AS (
    WITH wide AS (SELECT key_value, {{amounts_or_zero}} FROM (SELECT DISTINCT * FROM spend_history))
    SELECT key_value, anio, sum(COLUMNS('^(pim|devengado)$'))::DECIMAL(28,2) AS '\1_history'
    FROM ({{by_year}}) GROUP BY ALL
)
SELECT key_value, anio, pim_raw, pim_history, devengado_raw, devengado_history
FROM raw JOIN history USING (key_value, anio)
WHERE pim_raw <> pim_history OR devengado_raw <> devengado_history
