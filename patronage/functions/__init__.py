"""Column expressions: conversions, exact money arithmetic, scores and labels."""
