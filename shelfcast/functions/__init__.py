"""Column expressions that use only Spark built-in functions, with no Python UDFs."""
