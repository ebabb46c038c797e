"""Whole jobs: ingest into the stored tables, reports over them, and their writers."""
