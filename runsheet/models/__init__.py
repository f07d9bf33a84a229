"""Models that predict runtime and cost."""
