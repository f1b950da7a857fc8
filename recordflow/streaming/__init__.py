"""Structured Streaming jobs over record streams, each with its own checkpoint."""
