SELECT {{packed_amounts}}
FROM (SELECT {{descriptive}}, {{amounts_or_zero}} FROM (FROM spend_history WHERE {{junk_cells}} = 0))
