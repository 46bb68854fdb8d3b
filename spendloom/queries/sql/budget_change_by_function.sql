WITH sums AS (
    SELECT funcion, anio, sum(COLUMNS('^(pia|pim)$'))::DECIMAL(28,2),
           sum(greatest(pim::DECIMAL(28,2) - pia, 0))::DECIMAL(28,2) AS raised,
           sum(greatest(pia::DECIMAL(28,2) - pim, 0))::DECIMAL(28,2) AS reduced
    FROM ({{staged_gold}})
    GROUP BY funcion, anio
)
SELECT this.*, if(earlier.pim > 0, (this.pim - earlier.pim)::DOUBLE / earlier.pim::DOUBLE, NULL) AS pim_growth
FROM sums this
LEFT JOIN sums earlier ON earlier.funcion IS NOT DISTINCT FROM this.funcion AND earlier.anio = this.anio - 1
