"""Readers and writers for tables, workbooks, CSV exports and saved results."""
