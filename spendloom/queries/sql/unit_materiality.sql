WITH wide AS (SELECT sec_ejec, {{amounts_or_zero}} FROM spend_raw),
compared AS (
    SELECT sec_ejec, anio, sum(stated)::DECIMAL(28,2) AS expected, sum(loaded)::DECIMAL(28,2) AS found,
           abs(expected - found)::DECIMAL(28,2) AS abs_diff, 1000000 AS scale
    FROM (
        SELECT sec_ejec, anio, pia AS stated, 0 AS loaded FROM ({{by_year}})
        UNION ALL SELECT sec_ejec, anio, 0, pia FROM ({{staged_gold}})
    )
    GROUP BY sec_ejec, anio
)
SELECT sec_ejec, anio, expected AS total_raw, found AS total_gold, abs_diff,
       (coalesce({{error_steps}}, 0)::DECIMAL(28,0) * 0.000001)::DECIMAL(28,6) AS error_percentage,
       CASE WHEN abs_diff = 0 THEN 'exact'
            WHEN sign(expected) * abs_diff * 100000 < abs(expected) THEN 'immaterial'
            ELSE 'review' END AS verdict
FROM compared
