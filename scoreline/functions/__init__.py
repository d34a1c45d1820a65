"""Column builders: text handling, number guards and scoring formulas."""
