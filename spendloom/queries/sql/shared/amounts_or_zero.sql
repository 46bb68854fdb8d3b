-- Every amount column as a decimal, blank and junk as 0.
coalesce(([COLUMNS('.*_[0-9]{4}$')]){{as_number}}, 0)::DECIMAL(18,2) AS '\0'
