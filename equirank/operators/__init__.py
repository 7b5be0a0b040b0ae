"""DataFrame operators: rosters, cleaning, bias, scoring, ranking and votes."""
