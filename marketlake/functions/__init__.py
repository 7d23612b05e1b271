"""Column expressions: dates and durations, text folding, geography, JSON."""
