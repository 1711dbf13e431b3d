"""Column expressions: physiology formulas, clock features and hashed noise."""
