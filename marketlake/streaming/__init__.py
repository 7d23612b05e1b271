"""Structured Streaming jobs over order and review export files."""
