"""Column expressions and shared Arrow conversion helpers."""
