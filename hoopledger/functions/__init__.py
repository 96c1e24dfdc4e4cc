"""Column expressions for parsing, rounding and basketball metrics."""
