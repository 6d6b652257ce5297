"""Column expressions for catalog data, using only built-in Spark functions."""
