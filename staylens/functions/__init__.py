"""Column expressions: text parsing, flags and statistical tail functions."""
