"""Column expressions, strict JSON parsing, column names and SQL functions."""
