SELECT {{packed_labels}} FROM ({{staged_gold}})
