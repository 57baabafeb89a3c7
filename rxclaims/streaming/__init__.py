"""Structured Streaming jobs over arriving claims."""
