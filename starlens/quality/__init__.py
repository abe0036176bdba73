"""Data quality checks on incoming rows and audits of stored data."""
