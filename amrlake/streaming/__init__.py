"""Incremental jobs on Structured Streaming with exactly-once outputs."""
