"""Column expressions and small array helpers that run inside tasks."""
