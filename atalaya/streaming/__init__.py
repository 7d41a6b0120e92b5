"""Structured Streaming writers that update stored tables with exactly-once semantics."""
