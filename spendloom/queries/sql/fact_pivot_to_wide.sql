SELECT key_value, COLUMNS('_2022')::DECIMAL(28,2), COLUMNS('_2023')::DECIMAL(28,2), COLUMNS('_2024')::DECIMAL(28,2),
       COLUMNS('_2025')::DECIMAL(28,2), COLUMNS('_2026')::DECIMAL(28,2)
FROM (SELECT key_value, lower(tipo_monto) AS kind, anio, monto FROM ({{winning_cells}}))
PIVOT (
    sum(monto)
    FOR kind IN ('pia', 'pim', 'certificado', 'comprometido', 'devengado', 'girado')
        anio IN (2022, 2023, 2024, 2025, 2026)
)
