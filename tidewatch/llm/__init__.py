"""Operators for preparing text corpora: scoring, deduplication, extraction, formatting, archives and mixing."""
