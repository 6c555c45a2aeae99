"""Structured Streaming jobs for the catalogue directory, the element set feed and the position feed."""
