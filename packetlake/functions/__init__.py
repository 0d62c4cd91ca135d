"""Column transforms built from Spark's built-in functions."""
