"""Warehouse reports. Each takes a SparkSession and a source, and returns a DataFrame.

The `*_sql` modules contain equivalent DuckDB reference queries, which are not optimized for
scale. The tests compare each report's output against its reference query.
"""
