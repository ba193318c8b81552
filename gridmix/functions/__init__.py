"""Column expressions: header names, delimited fields and times."""
