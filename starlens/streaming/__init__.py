"""Structured Streaming loads and reports that update incrementally as files arrive."""
