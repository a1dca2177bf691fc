"""Column expressions: text cleaning, tokens, stop words and vector maths."""
