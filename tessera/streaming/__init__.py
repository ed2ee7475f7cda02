"""Incremental variants of the batch loads, on Structured Streaming."""
