-- One row per amount cell of the raw extract.
SELECT column_name, column_name[:-6] AS measure, column_name[-4:]::INT AS anio, cell, {{number}} AS amount
FROM (SELECT COLUMNS('_[0-9]{4}$') FROM spend_raw)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_[0-9]{4}$')))
