"""Statistics, cost and comparisons over recorded runs."""
