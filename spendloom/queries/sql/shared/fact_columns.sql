md5(key_value || anio || tipo_monto) AS fact_key, key_value, COLUMNS('^id_'), anio, tipo_monto, monto
