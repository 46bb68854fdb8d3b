SELECT {{fact_columns}} FROM ({{winning_cells}})
