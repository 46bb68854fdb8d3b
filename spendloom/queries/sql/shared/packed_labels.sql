COLUMNS(lambda name: name NOT LIKE '%_nombre'), [*COLUMNS('_nombre$')] AS labels
