"""End-to-end jobs composed from the loaders and reports."""
