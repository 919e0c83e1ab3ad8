"""Column expressions: narrative cleaning, labels and keyed randomness."""
