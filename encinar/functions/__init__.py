"""Column expressions: text cleaning, numbers, names, dates and geometry."""
