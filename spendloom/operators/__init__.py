"""DataFrame operators that work on any wide table with one column per measure and year."""
