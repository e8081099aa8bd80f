"""Structured Streaming jobs over decoded sheet rows as they arrive."""
