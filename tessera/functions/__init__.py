"""Column expressions used across the jobs; all are native Spark expressions."""
