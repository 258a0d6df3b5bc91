"""Structured Streaming jobs that update tables as orders, stock readings and requests arrive."""
