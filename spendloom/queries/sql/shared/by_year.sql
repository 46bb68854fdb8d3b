-- One row per row of the table named wide and year. Each measure's columns are in order of year.
SELECT {{descriptive}},
       unnest(list_transform(struct_keys(struct_pack(*COLUMNS('pia_[0-9]{4}$'))),
           lambda name: right(name, 4)::INT)) AS anio,
       unnest([*COLUMNS('pia_[0-9]{4}$')]) AS pia,
       unnest([*COLUMNS('pim_[0-9]{4}$')]) AS pim,
       unnest([*COLUMNS('certificado_[0-9]{4}$')]) AS certificado,
       unnest([*COLUMNS('comprometido_anual_[0-9]{4}$')]) AS comp_anual,
       unnest([*COLUMNS('comprometido_[0-9]{4}$')]) AS comp,
       unnest([*COLUMNS('devengado_[0-9]{4}$')]) AS devengado,
       unnest([*COLUMNS('girado_[0-9]{4}$')]) AS girado
FROM wide
