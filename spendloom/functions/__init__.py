"""Column expressions: amounts, text, keys, header names, CSV fields and JSON payloads."""
