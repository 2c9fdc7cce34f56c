"""Structured Streaming jobs over arriving upload and request files."""
