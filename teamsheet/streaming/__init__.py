"""Structured Streaming jobs over arriving appearances, match results and requests."""
