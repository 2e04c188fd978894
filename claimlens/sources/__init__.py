"""Readers and writers: source tables, delivered extracts, files, reports and documents."""
