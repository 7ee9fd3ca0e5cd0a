"""Column expressions and small DataFrame helpers. Expressions use built-in functions only."""
