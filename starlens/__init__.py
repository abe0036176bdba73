"""Starlens: loading, validation, reporting and forecasting for a star-schema sales warehouse."""

__version__ = "0.1.0"
