"""Structured Streaming jobs that update features incrementally as records arrive."""
