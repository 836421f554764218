"""Column expressions for field parsing, date parts, weather categories and numeric operations."""
