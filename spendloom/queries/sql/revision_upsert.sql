WITH versions AS (
    SELECT *, count(arrival_id) OVER line AS n_revisions, count(*) OVER line AS n_versions
    FROM (FROM spend_bronze UNION ALL BY NAME SELECT * EXCLUDE (published_at, landed_at) FROM ({{newest_revisions}}))
    WINDOW line AS (PARTITION BY key_value, sec_ejec, meta, fuente_financiamiento, especifica_det)
),
merged AS (
    SELECT * EXCLUDE (n_revisions, n_versions),
           CASE WHEN n_revisions = 0 THEN 'kept' WHEN n_versions > 1 THEN 'updated' ELSE 'inserted' END AS change_kind
    FROM versions
    WHERE arrival_id IS NOT NULL OR n_revisions = 0
)
SELECT {{packed_amounts}} FROM merged
