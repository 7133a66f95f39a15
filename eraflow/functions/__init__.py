"""Column expressions: strict text dates, end-date rules, blank handling, CSV fields."""
