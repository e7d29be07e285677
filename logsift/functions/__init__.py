"""Column -> Column functions built only from Spark's built-in expressions."""
