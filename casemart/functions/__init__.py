"""Column expressions for names, dates, numbers, keys and CSV fields."""
