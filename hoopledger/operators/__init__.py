"""General-purpose distributed operators that are robust to key skew."""
