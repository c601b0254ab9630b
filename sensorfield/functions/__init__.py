"""Column expressions: time arithmetic, validity checks, parsing and scalar transforms."""
