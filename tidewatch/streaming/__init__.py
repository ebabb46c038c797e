"""Structured Streaming ingest of landed polls."""
