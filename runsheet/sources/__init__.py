"""Readers that load tables, result folders and text files with declared schemas."""
