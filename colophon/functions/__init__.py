"""Column expressions that use only Spark built-in functions and also support streaming."""
