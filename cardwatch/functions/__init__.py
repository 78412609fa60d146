"""Column expressions: strict parsing, rounding, hashing and distribution tails."""
