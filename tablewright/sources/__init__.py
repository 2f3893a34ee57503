"""Readers and writers for tables, files, models and run records."""
