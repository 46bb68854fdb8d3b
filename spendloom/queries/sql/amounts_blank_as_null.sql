SELECT {{descriptive}}, list_transform([*COLUMNS('_[0-9]{4}$')], lambda cell: {{number}}) AS amounts
FROM (FROM spend_bronze WHERE {{junk_cells}} = 0)
