"""Structured Streaming jobs over arriving snapshot lines and file rows."""
