WITH RECURSIVE pairs AS (
    SELECT DISTINCT nullif(trim(key_value, ' '), '') AS source_key, trim(sec_ejec, ' ') AS unit
    FROM (SELECT key_value, sec_ejec FROM spend_raw UNION ALL SELECT key_value, sec_ejec FROM spend_history)
    WHERE unit <> ''
),
links AS (SELECT DISTINCT a.unit, b.unit AS other FROM pairs a JOIN pairs b USING (source_key)),
reach (unit, reached) AS (
    SELECT unit, unit FROM pairs
    UNION
    SELECT reach.unit, links.other FROM reach JOIN links ON links.unit = reach.reached
)
SELECT unit AS sec_ejec, min(reached) AS lineage_id, count(*) AS n_codes FROM reach GROUP BY unit
