"""Market-trade ingest, candles and analytics as Spark batch and streaming jobs."""

__version__ = "0.3.0"
