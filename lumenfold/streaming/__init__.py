"""Structured Streaming jobs that incrementally update tables, statistics and prices."""
