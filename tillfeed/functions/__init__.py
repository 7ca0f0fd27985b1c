"""Column expressions built entirely from native Spark functions."""
