"""Column -> Column helpers built from Spark SQL functions (text keys, numbers, dates, ids)."""
