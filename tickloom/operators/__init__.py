"""Transforms that take and return DataFrames."""
