"""Structured Streaming jobs over submission lines as they arrive."""
