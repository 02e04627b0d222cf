"""Column expressions for the key rules and the record rules, built only from Spark SQL functions."""
