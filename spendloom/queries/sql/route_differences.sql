WITH staged AS (SELECT super_id, anio, count(*) AS n, sum(pim) AS pim FROM ({{staged_gold}}) GROUP BY ALL),
unified AS (SELECT super_id, anio, count(*) AS n, sum(pim) AS pim FROM ({{unified_gold}}) GROUP BY ALL)
SELECT super_id, anio,
       CASE WHEN u.n IS NULL THEN 'only_staged' WHEN s.n IS NULL THEN 'only_unified' ELSE 'both' END AS difference,
       coalesce(s.n, 0) AS n_staged, coalesce(u.n, 0) AS n_unified,
       coalesce(s.pim, 0)::DECIMAL(28,2) AS pim_staged, coalesce(u.pim, 0)::DECIMAL(28,2) AS pim_unified
FROM staged s FULL JOIN unified u USING (super_id, anio)
WHERE n_staged <> n_unified OR pim_staged <> pim_unified
