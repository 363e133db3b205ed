"""Data sources and sinks: data folders, text files, tables and scratch storage."""
