"""Incremental loads and running totals with Structured Streaming."""
