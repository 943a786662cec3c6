"""Structured Streaming jobs over landed emission lines."""
