"""Readers and writers for tables, feed files, topics and the serving store."""
