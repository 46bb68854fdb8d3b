-- The number of junk cells in the row.
len(list_filter([*COLUMNS('_[0-9]{4}$')], lambda cell: cell <> '' AND {{number}} IS NOT DISTINCT FROM NULL))
