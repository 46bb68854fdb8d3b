SELECT *, total_original - total_filtrado AS filas_eliminadas
FROM (SELECT count(*) AS total_original FROM ({{typed_raw}}))
POSITIONAL JOIN (SELECT count(*) AS total_filtrado FROM ({{filtered}}))
