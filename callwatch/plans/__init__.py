"""Whole jobs over stored tables; each takes ``(spark, table_dir)`` and returns a DataFrame."""
