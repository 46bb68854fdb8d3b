SELECT {{packed_amounts}} FROM spend_raw QUALIFY count(key_value) OVER (PARTITION BY key_value) > 1
