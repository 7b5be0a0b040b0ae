"""Column expressions: the weight schedule, exact ratios and percentiles."""
