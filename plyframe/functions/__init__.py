"""Column expressions: classification, opening names, accuracy, movetext, rounding."""
