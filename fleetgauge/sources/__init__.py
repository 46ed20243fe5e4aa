"""Readers and writers for input tables, raw folders, CSV exports and the output store."""
