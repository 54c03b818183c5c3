"""Structured Streaming versions of the load, dedup and mart jobs."""
