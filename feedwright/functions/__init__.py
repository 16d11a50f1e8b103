"""Column expressions that use only built-in Spark functions, avoiding row-by-row processing in Python."""
