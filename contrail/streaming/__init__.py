"""Structured Streaming jobs over the landing table and the history table."""
