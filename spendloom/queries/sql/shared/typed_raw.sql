-- The raw rows without junk, with decimal amounts.
SELECT {{descriptive}}, {{amounts_or_zero}} FROM (FROM spend_raw WHERE {{junk_cells}} = 0)
