"""Column expressions: point decoding, geodesy, text parsing and formatting."""
