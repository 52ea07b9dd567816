"""Structured Streaming jobs over the landed feeds."""
