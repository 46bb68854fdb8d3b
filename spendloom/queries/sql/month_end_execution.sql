WITH revisions AS (SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landed_on FROM spend_revisions),
months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(landed_on)) - INTERVAL 1 MONTH, max(landed_on), INTERVAL 1 MONTH
    ))) AS month_end
    FROM revisions
),
known AS (
    FROM (FROM spend_bronze UNION ALL BY NAME FROM revisions WHERE key_value IS NOT NULL AND {{junk_cells}} = 0)
    JOIN months ON landed_on IS NULL OR landed_on <= month_end
    QUALIFY 1 = rank() OVER (
        PARTITION BY month_end, key_value, sec_ejec, meta, fuente_financiamiento, especifica_det
        ORDER BY published_at DESC NULLS LAST, arrival_id DESC NULLS LAST
    )
),
units AS (
    SELECT month_end, sec_ejec, count(*) AS n_rows, count(arrival_id) AS n_revised,
           sum(coalesce(([pim_2026]){{as_number}}, 0))::DECIMAL(28,2) AS pim,
           sum(coalesce(([devengado_2026]){{as_number}}, 0))::DECIMAL(28,2) AS devengado
    FROM known GROUP BY ALL
)
SELECT *, (devengado - lag(devengado, 1, 0) OVER (PARTITION BY sec_ejec ORDER BY month_end))::DECIMAL(28,2)
    AS devengado_change
FROM units
QUALIFY month_end > (SELECT min(month_end) FROM months)
