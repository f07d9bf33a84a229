"""Build call plans from experiment settings."""
