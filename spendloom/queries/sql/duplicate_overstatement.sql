WITH cells AS (
    SELECT column_name, copies, coalesce({{number}}, 0)::DECIMAL(28,2) AS amount
    FROM (SELECT *, count(*)::INT AS copies FROM spend_raw GROUP BY ALL)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_[0-9]{4}$')))
)
SELECT column_name[:-6] AS measure, column_name[-4:]::INT AS anio,
       sum(amount * copies)::DECIMAL(28,2) AS total_all, sum(amount)::DECIMAL(28,2) AS total_distinct,
       (total_all - total_distinct)::DECIMAL(28,2) AS overstated,
       sum(if(amount = 0, 0, copies - 1))::BIGINT AS n_surplus_rows
FROM cells
GROUP BY column_name
