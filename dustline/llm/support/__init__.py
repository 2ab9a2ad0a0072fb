"""Shared utilities for corpus operators: array and text helpers, size-limited batching, and link graphs."""
