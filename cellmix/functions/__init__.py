"""Column expressions and small helpers: totals, percentages, labels, display text and statistics."""
