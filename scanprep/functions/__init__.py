"""Domain rules implemented as native Spark column expressions, without UDFs."""
