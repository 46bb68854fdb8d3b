SELECT sec_ejec, count(*) AS n_lines, sum(pim_2026)::DECIMAL(28,2) AS pim,
       sum(devengado_2026)::DECIMAL(28,2) AS devengado, sum(girado_2026)::DECIMAL(28,2) AS girado
FROM (SELECT sec_ejec, {{amounts_or_zero}} FROM ({{newest_revisions}}))
GROUP BY sec_ejec
