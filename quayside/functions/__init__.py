"""Column-expression helpers built from Spark built-in functions only."""
