"""Incremental jobs over arriving rows (Structured Streaming with exactly-once table merges)."""

__all__ = []
