"""Read the Parquet datasets in a data directory with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.sources import files

SCHEMAS = {
    "trade_ticks": schemas.TICK_SCHEMA,
    "trade_records": schemas.RECORD_SCHEMA,
    "feed_messages": schemas.FEED_MESSAGE_SCHEMA,
    "dead_letters": schemas.STORED_TRADE_SCHEMA,
    "stored_candles": schemas.CANDLE_SCHEMA,
    "news_headlines": schemas.HEADLINE_SCHEMA,
    "news_records": schemas.RECORD_SCHEMA,
    "instruments": schemas.INSTRUMENT_SCHEMA,
}


def location(data_dir: str, name: str) -> str:
    """Return the path of a dataset, which may be a single file or a directory."""
    return files.join(str(data_dir), f"{name}.parquet")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(location(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, location(data_dir, name), SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(files.as_glob(path))
