"""Readers and writers for source tables, raw feeds, saved pages and persisted results."""
