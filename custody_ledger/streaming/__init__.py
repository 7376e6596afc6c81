"""Structured Streaming jobs that incrementally update the store and its derived tables."""
