"""Column expressions: they read no data and start no job."""
