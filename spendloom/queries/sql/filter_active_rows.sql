SELECT {{packed_amounts}} FROM ({{filtered}})
