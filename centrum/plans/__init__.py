"""Whole jobs over the input tables, each ``fn(spark, tables_dir, ...)`` returning a DataFrame."""
