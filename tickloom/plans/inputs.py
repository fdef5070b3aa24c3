"""Shared inputs for the named queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_index
from tickloom.operators import quality
from tickloom.sources import datasets
from tickloom.sources.replay import StreamReplay
from tickloom.sources.scratch import materialize


def read_usable_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.filter_usable_trades(datasets.read(spark, data_dir, "trade_ticks"))


def replay_records_split_by_time(
    spark: SparkSession, data_dir: str, split_at: datetime
) -> StreamReplay:
    """Replay the trade topic in two batches: 0 for records appended before ``split_at``, 1 for the rest."""
    return StreamReplay(
        datasets.read(spark, data_dir, "trade_records"),
        F.col("appended_at") >= F.lit(split_at),
    )


def replay_records_split_by_offset(
    spark: SparkSession, data_dir: str, split_at: datetime
) -> StreamReplay:
    """Replay the trade topic in two batches, splitting each partition at its first offset at or after ``split_at``."""
    records = datasets.read(spark, data_dir, "trade_records")
    later_records = records.filter(F.col("appended_at") >= F.lit(split_at))
    split_offsets = materialize(
        later_records.groupBy("partition_id").agg(F.min("log_offset").alias("cut"))
    )
    return StreamReplay(
        records.join(split_offsets, "partition_id", "left"),
        F.expr("coalesce(log_offset >= cut, false)"),
    )


def replay_records_by_day(spark: SparkSession, data_dir: str) -> StreamReplay:
    """Replay the trade topic in one batch per append date, numbered by days since the epoch."""
    return StreamReplay(
        datasets.read(spark, data_dir, "trade_records"),
        interval_index("appended_at", "1 day"),
    )


def replay_ticks_by_arrival(
    spark: SparkSession, data_dir: str, num_batches: int
) -> StreamReplay:
    """Replay the ticks in arrival order, bucketed into ``num_batches`` equal time intervals."""
    ticks = datasets.read(spark, data_dir, "trade_ticks")
    arrival = F.unix_seconds("received_at")
    min_arrival, max_arrival = ticks.agg(F.min(arrival), F.max(arrival)).first()
    return StreamReplay(
        ticks,
        F.width_bucket(
            arrival, F.lit(min_arrival or 0), F.lit((max_arrival or 0) + 1), num_batches
        ),
    )
