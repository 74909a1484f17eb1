"""Readers and writers for the standard tables, raw files, topics, databases and data lake tables."""
