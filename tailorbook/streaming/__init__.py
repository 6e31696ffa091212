"""Structured Streaming jobs over the order and touch feeds."""
