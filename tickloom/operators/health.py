"""Hourly health metrics for a topic's partitions: share of records, retries and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import interval_start
from tickloom.operators import records
from tickloom.operators.series import compute_median_bounds
from tickloom.sources.scratch import ScratchDir, materialize


def compute_partition_health(
    topic_records: DataFrame, schema: str, event_time_col: str
) -> DataFrame:
    """Return metrics per partition for every hour in which the topic has records. Stalled partitions show 0.

    A retry is a decodable record whose bytes duplicate an earlier record. Lag is the time from ``event_time_col``
    to the append time. The median lag is exact, using the lower of the two middle values for an even count.
    """
    keys = ["partition_id", "hour_start"]
    hour = interval_start("appended_at", "1 hour").alias("hour_start")
    lag = (F.unix_micros("appended_at") - F.unix_micros(event_time_col)).alias("lag")
    with ScratchDir(topic_records.sparkSession) as scratch:
        decoded = records.decode(topic_records, schema)
        digest = F.when(records.is_ok(), F.unhex(F.sha2("value", 256))).alias("digest")
        hashed = scratch.materialize(
            decoded.select(
                *schemas.LOG_POSITION_FIELDS, "appended_at", hour, lag, digest
            )
        )
        decodable = hashed.filter(F.isnotnull("digest"))
        originals = decodable.groupBy("digest").agg(
            F.min(F.struct("appended_at", *schemas.LOG_POSITION_FIELDS)).alias("first")
        )
        originals = (
            originals.select("first.*")
            .groupBy("partition_id", hour)
            .agg(F.count("*").alias("originals"))
        )
        medians = compute_median_bounds(decodable, keys, "lag", scratch).select(
            *keys, F.col("lower").alias("median_lag_us")
        )
        counts = hashed.groupBy(*keys).agg(
            F.count("*").alias("records"),
            F.count("digest").alias("decoded"),
            F.max("lag").alias("max_lag_us"),
        )
        metrics = materialize(
            counts.join(originals, keys, "left").join(medians, keys, "left")
        )

    partition_ids = [
        partition_id
        for (partition_id,) in metrics.select("partition_id").distinct().collect()
    ]
    all_partitions = F.explode(F.lit(partition_ids).cast("array<bigint>")).alias(
        "partition_id"
    )
    grid = (
        metrics.select("hour_start")
        .distinct()
        .select("hour_start", all_partitions)
        .join(metrics, keys, "left")
    )
    return grid.fillna(0, ["records", "decoded", "originals"]).select(
        *keys,
        "records",
        (
            F.col("records") / F.sum("records").over(Window.partitionBy("hour_start"))
        ).alias("share"),
        (F.col("records") - F.col("decoded")).alias("undecodable"),
        (F.col("decoded") - F.col("originals")).alias("retries"),
        "median_lag_us",
        "max_lag_us",
    )
