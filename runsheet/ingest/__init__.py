"""Ingest raw responses and result files into tables of run records."""
