SELECT {{packed_amounts}} FROM ({{homogenized}})
