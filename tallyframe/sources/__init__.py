"""Readers: the raw tables, plain text lines, delimited text and fixed-width weather records."""
