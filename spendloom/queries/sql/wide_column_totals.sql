WITH cells AS ({{raw_cells}})
SELECT measure, anio, sum(amount)::DECIMAL(28,2) AS total, count(amount) AS n_numbers FROM cells GROUP BY measure, anio
UNION ALL
SELECT measure, NULL, coalesce(sum(amount), 0)::DECIMAL(28,2), count(amount) FROM cells GROUP BY measure
