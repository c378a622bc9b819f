"""Batch jobs. Each takes a Spark session and a directory of tables, and returns a DataFrame."""
