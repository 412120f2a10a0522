"""Structured Streaming jobs that incrementally update stored results as reviews arrive."""
