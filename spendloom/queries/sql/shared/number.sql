-- The number in the text named cell; null if it is blank or junk.
CASE WHEN regexp_full_match(cell, '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
     THEN try_cast(regexp_replace(cell, '\s', '', 'g') AS DECIMAL(18,2)) END
