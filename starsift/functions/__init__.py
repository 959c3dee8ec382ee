"""Column expressions for review data, using only Spark's built-in functions."""
