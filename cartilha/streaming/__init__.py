"""Structured Streaming jobs that publish, ingest and aggregate result events."""
