"""Batch jobs that load, repair and maintain the tables. Each is safe to rerun."""
