-- One row per cell of the table named wide that is a number other than 0 before rounding.
FROM (
    SELECT *, column_name[-4:]::INT AS anio, upper(split_part(column_name, '_', 1)) AS tipo_monto,
           column_name LIKE '%anual%' AS is_annual, {{number}} AS monto, sign(try_cast(cell AS DOUBLE)) AS sign
    FROM wide UNPIVOT (cell FOR column_name IN (COLUMNS('_[0-9]{4}$')))
)
WHERE monto IS NOT NULL AND sign <> 0
