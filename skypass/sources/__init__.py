"""Readers and writers: input tables, catalogue text and result tables."""
