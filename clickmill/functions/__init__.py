"""Column expressions for parsing, validating and encoding values."""
