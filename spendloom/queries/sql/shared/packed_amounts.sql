{{descriptive}}, [*COLUMNS('_[0-9]{4}$')] AS amounts
