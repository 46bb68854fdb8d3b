SELECT anio, depth, if(depth >= 1, nivel_gobierno, NULL) AS nivel_gobierno, if(depth >= 2, sector, NULL) AS sector,
       if(depth >= 3, pliego, NULL) AS pliego, if(depth >= 4, sec_ejec, NULL) AS sec_ejec,
       count(*) AS n_lines, sum(COLUMNS('^(pia|pim|devengado|girado)$'))::DECIMAL(28,2)
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM ({{staged_gold}}))
GROUP BY ALL
