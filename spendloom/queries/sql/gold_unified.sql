SELECT {{packed_labels}} FROM ({{unified_gold}})
