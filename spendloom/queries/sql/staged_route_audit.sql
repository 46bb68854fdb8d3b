WITH wide AS ({{filtered}}),
years AS ({{by_year}}),
gold AS ({{staged_gold}}),
clean AS ({{typed_raw}}),
figures (validation, side, figure) AS (
    SELECT '1. Raw-Homogenized Integrity', 'a', count(*) FROM spend_raw
    UNION ALL SELECT unnest(['1. Raw-Homogenized Integrity', '2. Zero-Row Filtering (Clean)']), unnest(['b', 'a']),
                     count(*)
              FROM clean
    UNION ALL SELECT '2. Zero-Row Filtering (Clean)', 'b', count(*) FROM wide
    UNION ALL SELECT '4. Super ID Uniqueness (Primary Key)', unnest(['a', 'b']),
                     unnest([count(*), count(DISTINCT super_id)])
              FROM gold
    UNION ALL SELECT '5. Null Values in Filtered Table', unnest(['a', 'b']),
                     unnest([count(*), count(*) FILTER (list_count([pia_2022, pia_2023, pia_2024, pia_2025]) < 4)])
              FROM wide
    UNION ALL SELECT unnest(['3. Total PIM Reconciliation (2022-2025)', '6. Annual Variance ' || anio]), side, pia
              FROM (SELECT 'a' AS side, anio, pia FROM years UNION ALL SELECT 'b', anio, pia FROM gold)
),
compared AS (
    SELECT validation, sum(figure) FILTER (side = 'a')::DECIMAL(28,2) AS expected,
           sum(figure) FILTER (side = 'b')::DECIMAL(28,2) AS found,
           abs(expected - found)::DECIMAL(28,2) AS abs_diff, 1000000 AS scale
    FROM figures
    GROUP BY validation
)
SELECT validation, expected AS valor_a, found AS valor_b, abs_diff,
       (if(expected = 0, 0, {{error_steps}})::DECIMAL(28,0) * 0.000001)::DECIMAL(28,6) AS error_percentage,
       coalesce(CASE validation[1]
           WHEN '1' THEN if(abs_diff = 0, '✅ OK', NULL)
           WHEN '2' THEN format('ℹ️ Cleaned: {} empty rows', (expected - found)::BIGINT)
           WHEN '4' THEN if(abs_diff = 0, '✅ OK (Unique ID)', NULL)
           WHEN '5' THEN if(found = 0, '✅ Clean', NULL)
           ELSE if(sign(expected) * abs_diff * 100000 < abs(expected), '✅ OK (Inmaterial)', NULL)
       END, '❌ REVIEW REQUIRED') AS audit_status
FROM compared
