"""Column expressions: text normalisation, exact rounding, derived features."""
