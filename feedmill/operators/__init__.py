"""Domain-agnostic DataFrame transforms that are robust to key skew."""
