SELECT {{packed_amounts}} FROM spend_bronze
