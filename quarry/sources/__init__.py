"""Readers and writers: Parquet tables, delimited text, JSON lines, fixed-width and plain text."""
