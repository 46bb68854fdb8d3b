-- The columns without a year.
COLUMNS(lambda name: NOT regexp_matches(name, '_[0-9]{4}$'))
