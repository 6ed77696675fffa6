"""Structured Streaming jobs that update tables incrementally as files land, instead of a daily reload."""
