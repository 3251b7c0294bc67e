"""Structured Streaming queries that keep the speed view current."""
