"""Table operators: cleaning, order state, enrichment joins, sampling, checks."""
