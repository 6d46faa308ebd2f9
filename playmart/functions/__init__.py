"""Column expressions built only from native Spark functions, so no rows are serialized to Python."""
