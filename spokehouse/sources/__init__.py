"""Readers and writers for source tables, landed files, databases, stored tables and the catalog."""
