WITH stated AS (
    SELECT column_name, sum({{number}})::DECIMAL(28,2) AS expected
    FROM spend_bronze UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^(pia|pim|devengado)_202[45]$')))
    GROUP BY column_name
),
loaded AS (SELECT column_name, sum(monto)::DECIMAL(28,2) AS found FROM ({{winning_cells}}) GROUP BY column_name),
compared AS (
    SELECT *, abs(expected - found)::DECIMAL(28,2) AS abs_diff, 10000000000 AS scale
    FROM stated LEFT JOIN loaded USING (column_name)
)
SELECT format('Reconciliación {} {}', upper(column_name[:3]), column_name[-4:]) AS validation,
       expected AS total_bronze, found AS total_gold, abs_diff,
       (if(expected <> 0, {{error_steps}}, 0)::DECIMAL(27,0) * 0.0000000001)::DECIMAL(32,10) AS error_percentage,
       CASE WHEN abs_diff = 0 THEN '✅ OK (Exacto)'
            WHEN sign(expected) * abs_diff * 100000 < abs(expected) THEN '✅ OK (Inmaterial)'
            ELSE '❌ REVISAR DIFERENCIA' END AS audit_status
FROM compared
