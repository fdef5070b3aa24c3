"""Data sources and sinks: datasets, topics, catalog tables and scratch directories."""
