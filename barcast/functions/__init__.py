"""Column expressions: parsing, scaling formulas, split rules and serving JSON."""
