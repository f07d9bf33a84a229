"""Invocation metrics derived from timestamps and Linux system files."""
