"""Column expressions for UTC time arithmetic and strict JSON parsing."""
