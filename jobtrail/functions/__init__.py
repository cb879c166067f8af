"""Column expressions: the per-row rules, written with built-in functions only."""
