"""Data sources and sinks: raw lines, datasets, tables and scratch storage."""
