"""Column expressions that perform no I/O and trigger no shuffles."""
