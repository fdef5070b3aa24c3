"""Structured Streaming jobs. Each ``start_*`` function returns the running query."""
