"""Load delivered records into the warehouse."""
