-- Clean text and decimal amounts. The empty first branch only fixes the order of the columns.
(SELECT {{descriptive}} FROM spend_raw LIMIT 0)
UNION ALL BY NAME
SELECT key_value, sec_ejec, {{clean_labels}}, COLUMNS('_[0-9]{4}$'),
       upper(trim(COLUMNS(lambda name: NOT regexp_matches(name, '^key_value$|^sec_ejec$|_nombre$|_[0-9]{4}$')), ' '))
FROM ({{typed_raw}})
