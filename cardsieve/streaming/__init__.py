"""Structured Streaming jobs that incrementally update scores, joined rows and statistics."""
