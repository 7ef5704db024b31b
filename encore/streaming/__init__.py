"""Structured Streaming jobs over the listen log."""
