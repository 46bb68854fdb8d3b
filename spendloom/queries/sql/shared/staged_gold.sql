WITH wide AS ({{filtered}})
SELECT md5(concat_ws('', key_value, sec_ejec, meta, fuente_financ, especifica_det, anio)) AS super_id, *
FROM ({{by_year}})
WHERE list_sum([pia, pim, devengado, girado]) > 0
