SELECT tipo_monto, anio, count(*) AS n_facts, sum(monto)::DECIMAL(28,2) AS total,
       row_number() OVER (ORDER BY anio, tipo_monto)::INT AS sort_rank
FROM ({{winning_cells}})
GROUP BY tipo_monto, anio
