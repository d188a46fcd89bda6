"""Readers and writers for input tables, CSV files, databases and downloaded files."""
