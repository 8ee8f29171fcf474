"""Column expressions that use only Spark built-in functions, so no Python runs on the executors."""
