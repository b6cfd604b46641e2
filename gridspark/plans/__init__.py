"""Predefined billing report and platform jobs over a directory of Parquet tables.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs expressible in
plain SQL have a DuckDB reference query with the same name in the same directory, and the tests
compare their results.
"""
