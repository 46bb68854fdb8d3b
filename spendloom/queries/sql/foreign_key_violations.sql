WITH checked AS (
    SELECT *, list_count(codes) = len(codes) AS is_whole, is_whole AND known IS NULL AS is_missing
    FROM (SELECT {{dimension_keys}} FROM spend_revisions)
    LEFT JOIN (SELECT DISTINCT {{dimension_keys}}, true AS known FROM spend_bronze) USING (dimension_name, codes)
)
SELECT dimension_name, count(*) FILTER (NOT is_whole) AS n_null, count(*) FILTER (is_whole) AS n_checked,
       count(*) FILTER (is_missing) AS n_violations, count(DISTINCT codes) FILTER (is_missing) AS n_missing_keys
FROM checked
GROUP BY dimension_name
