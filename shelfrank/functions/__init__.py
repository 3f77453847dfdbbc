"""Column expressions: price and category parsing, vector maths."""
