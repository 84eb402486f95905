"""Structured Streaming jobs over the landing feeds."""
