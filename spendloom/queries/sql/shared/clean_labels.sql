-- Every label column trimmed, upper-cased and unaccented.
upper(translate(trim(COLUMNS('.*_nombre$'), ' '), 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU')) AS '\0'
