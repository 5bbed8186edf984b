"""Structured Streaming ingestion of delivered transaction files."""
