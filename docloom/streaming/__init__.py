"""Structured Streaming queries. Each takes a streaming DataFrame and returns the started query."""
