"""Column functions that take columns or column names and return a column."""
