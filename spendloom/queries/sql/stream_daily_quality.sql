WITH flagged AS (
    SELECT make_timestamp(epoch_us(published_at))::DATE AS published_on, key_value,
           epoch_us(landed_at) - epoch_us(published_at) > 86400000000 AS is_late, {{junk_cells}} > 0 AS is_junk,
           struct_pack(*COLUMNS(* EXCLUDE (arrival_id, landed_at))) AS content
    FROM spend_revisions
)
SELECT published_on, count(*) AS n_rows, count(*) FILTER (is_late) AS n_late, count(*) FILTER (is_junk) AS n_junk,
       count(*) - count(key_value) AS n_null_key, count(*) - count(DISTINCT content) AS n_redelivered
FROM flagged
GROUP BY published_on
