"""Tables updated incrementally from streams of runs and files."""
