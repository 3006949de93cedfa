"""Structured Streaming jobs that incrementally update stored tables as ratings arrive."""
