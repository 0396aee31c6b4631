"""Readers and writers for files, keyed tables, databases and the catalog."""
