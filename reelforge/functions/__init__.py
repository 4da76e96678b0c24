"""Column expressions for text, dates, delimited fields and lookup responses."""
