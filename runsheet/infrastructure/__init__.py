"""Container and host analysis: load, reuse, contention and sharing."""
