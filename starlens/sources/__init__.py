"""Data sources and sinks: Parquet tables, CSV files and SQL databases."""
