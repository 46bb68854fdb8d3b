SELECT pk_md5, tipo_metrica, anio, count(*) AS n_rows, count(DISTINCT monto) AS n_amounts
FROM ({{silver}})
GROUP BY ALL
HAVING n_rows > 1
