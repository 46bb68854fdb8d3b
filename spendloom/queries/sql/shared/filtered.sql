-- The homogenized rows whose amounts, the annual commitment aside, sum above 0.
FROM ({{homogenized}})
WHERE list_sum([*COLUMNS('^(pia|pim|certificado|comprometido|devengado|girado)_[0-9]{4}$')]) > 0
