FROM (FROM spend_revisions WHERE key_value IS NOT NULL AND {{junk_cells}} = 0)
QUALIFY 1 = row_number() OVER (
    PARTITION BY key_value, sec_ejec, meta, fuente_financiamiento, especifica_det
    ORDER BY published_at DESC NULLS LAST, arrival_id DESC
)
