"""Readers and writers for input tables, workbooks, feed files, dimensions and releases."""
