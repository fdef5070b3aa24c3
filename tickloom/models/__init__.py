"""Models fitted with Spark on trades and headlines."""
