"""Column expressions. Each takes columns and returns a column without triggering a Spark job."""
