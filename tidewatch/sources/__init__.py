"""Readers of the landed feeds, lists and saved lookup pages."""
