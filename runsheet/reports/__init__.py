"""Grouped experiment reports: run filtering, category aggregation, raw runs and text rendering."""
