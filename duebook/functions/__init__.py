"""Column expression helpers that take column names and use only Spark built-in functions."""
