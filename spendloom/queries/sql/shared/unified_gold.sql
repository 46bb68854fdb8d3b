WITH wide AS (SELECT COLUMNS(lambda name: name NOT LIKE '%_nombre'), {{clean_labels}} FROM ({{typed_raw}}))
SELECT md5(concat_ws('', key_value, sec_ejec, meta, fuente_financ, especifica_det, anio)) AS super_id, *
FROM ({{by_year}})
WHERE list_sum([pia, pim, certificado, comp_anual, comp, devengado, girado]) > 0
