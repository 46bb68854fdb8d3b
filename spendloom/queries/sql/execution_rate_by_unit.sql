SELECT *, if(pim > 0, devengado::DOUBLE / pim::DOUBLE, NULL) AS execution_rate,
       (pim - devengado)::DECIMAL(28,2) AS unspent,
       rank() OVER (PARTITION BY anio ORDER BY pim - devengado DESC) AS unspent_rank
FROM (
    SELECT sec_ejec, anio, sum(COLUMNS('^(pia|pim|devengado|girado)$'))::DECIMAL(28,2)
    FROM ({{staged_gold}}) GROUP BY ALL
)
