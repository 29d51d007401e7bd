"""Structured Streaming jobs over message records."""
