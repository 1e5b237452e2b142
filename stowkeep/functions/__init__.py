"""Column expressions for paths, JSON values, timestamps and measures."""
