"""Column expressions for field parsing, exact monetary arithmetic, date keys and report formatting."""
