"""Column expressions and their supporting vectorized helpers."""
